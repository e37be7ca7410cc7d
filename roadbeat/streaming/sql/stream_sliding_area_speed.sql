WITH windowed AS (
    SELECT *, date_trunc('hour', date_time) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM (SELECT DISTINCT * FROM reading_updates)
    WHERE geohash IS NOT NULL AND average_speed > 0 AND number_of_vehicles > 0
          AND received_at <= date_time + INTERVAL 48 HOURS
)
SELECT geohash[:5] AS area, window_start, count(*) AS messages,
       sum(number_of_vehicles)::BIGINT AS vehicles,
       sum(average_speed::BIGINT * number_of_vehicles) / sum(number_of_vehicles) AS weighted_speed
FROM windowed
GROUP BY ALL
