WITH hours AS (
    SELECT geohash, if(isodow(date_time) >= 6, 'weekend', 'weekday') AS day_type,
           hour(date_time)::INT AS hour, avg(number_of_vehicles) AS vehicles
    FROM readings
    WHERE geohash IS NOT NULL AND date_time IS NOT NULL AND number_of_vehicles >= 0
    GROUP BY ALL
)
SELECT geohash, day_type, first(hour ORDER BY vehicles DESC, hour) AS peak_hour,
       max(vehicles) AS peak_vehicles, max(vehicles) / nullif(avg(vehicles), 0) AS peak_ratio
FROM hours
GROUP BY ALL
