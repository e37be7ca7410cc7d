WITH hours AS (
    SELECT DISTINCT geohash, minimum_speed, maximum_speed, average_speed, number_of_vehicles,
                    date_trunc('hour', date_time) AS hour_start
    FROM readings
),
runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (
                  PARTITION BY geohash, minimum_speed, maximum_speed, average_speed,
                               number_of_vehicles
                  ORDER BY hour_start)) AS run
    FROM hours
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT geohash, minimum_speed, maximum_speed, average_speed, number_of_vehicles,
       min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS run_hours
FROM runs
GROUP BY 1, 2, 3, 4, 5, run
HAVING count(*) >= 4
