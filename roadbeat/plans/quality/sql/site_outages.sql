WITH steps AS (
    SELECT *, lead(hour_start) OVER (PARTITION BY geohash ORDER BY hour_start) AS resumed
    FROM (SELECT DISTINCT geohash, date_trunc('hour', date_time) AS hour_start
          FROM readings WHERE geohash IS NOT NULL AND date_time IS NOT NULL)
)
SELECT geohash, hour_start + INTERVAL 1 HOUR AS first_hour, resumed - INTERVAL 1 HOUR AS last_hour,
       date_diff('hour', hour_start, resumed) - 1 AS missing_hours
FROM steps
WHERE missing_hours >= 3
