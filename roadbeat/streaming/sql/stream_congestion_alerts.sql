WITH slow AS (
    SELECT *, date_time > lag(date_time) OVER (PARTITION BY geohash ORDER BY date_time)
                          + INTERVAL 1 HOUR AS opens
    FROM readings
    WHERE geohash IS NOT NULL AND date_time IS NOT NULL AND average_speed BETWEEN 1 AND 29
)
SELECT geohash, min(date_time) AS first_time, max(date_time) AS last_time, count(*) AS row_count,
       min(average_speed) AS lowest_speed
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY geohash ORDER BY date_time) AS spell
      FROM slow)
GROUP BY geohash, spell
HAVING last_time >= first_time + INTERVAL 2 HOURS
