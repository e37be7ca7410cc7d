WITH versions AS (
    SELECT geohash, date_time, average_speed, NULL AS update_id, false AS is_after FROM readings
    UNION ALL
    SELECT geohash, date_time, average_speed, update_id, true FROM {{upsert_reading_updates}}
)
SELECT district, year(date_time)::INT AS year, month(date_time)::INT AS month,
       count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       avg(average_speed) FILTER (NOT is_after) AS speed_before,
       avg(average_speed) FILTER (is_after) AS speed_after
FROM versions JOIN {{build_site_dimension}} USING (geohash)
GROUP BY ALL
HAVING count(update_id) > 0
