SELECT geohash, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*) AS slow_hours, min(speed) AS lowest_speed
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY geohash ORDER BY hour_start))
                  AS run
    FROM {{hourly_speeds}}
    WHERE speed < 30
)
GROUP BY geohash, run
