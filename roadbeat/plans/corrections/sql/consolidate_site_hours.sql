SELECT geohash, date_trunc('hour', date_time) AS hour_start, count(*) AS row_count,
       min(minimum_speed) AS minimum_speed, max(maximum_speed) AS maximum_speed,
       sum(average_speed::BIGINT * number_of_vehicles) FILTER (moving)
           / sum(number_of_vehicles) FILTER (moving) AS average_speed,
       sum(number_of_vehicles)::BIGINT AS number_of_vehicles
FROM (SELECT DISTINCT * EXCLUDE (source_file),
                      average_speed > 0 AND number_of_vehicles > 0 AS moving
      FROM readings)
WHERE geohash IS NOT NULL AND date_time IS NOT NULL
GROUP BY ALL
