WITH steps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER in_time) AS step,
           lead(speed) OVER in_time AS next_speed
    FROM {{hourly_speeds}}
    WINDOW in_time AS (PARTITION BY geohash ORDER BY hour_start)
)
SELECT geohash, hour_start, speed, false AS filled FROM steps
UNION ALL
SELECT geohash, hour_start + to_hours(ahead), speed + (next_speed - speed) * ahead / step, true
FROM (SELECT *, unnest(range(1, step)) AS ahead FROM steps WHERE step <= 4)
