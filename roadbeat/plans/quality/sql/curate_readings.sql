WITH mended AS (
    SELECT date_time, latitude, longitude, repaired_geohash, average_speed, number_of_vehicles,
           if(minimum_speed > maximum_speed, maximum_speed, minimum_speed) AS low,
           if(minimum_speed > maximum_speed, minimum_speed, maximum_speed) AS high,
           count(*) AS copies,
           bool_and(minimum_speed > maximum_speed OR geohash IS DISTINCT FROM repaired_geohash)
               AS repaired
    FROM {{repaired_geohashes}}
    GROUP BY ALL
),
judged AS (
    SELECT *, coalesce(
        year(date_time) BETWEEN 2020 AND 2022 AND repaired_geohash IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
        AND low >= 0 AND average_speed BETWEEN low AND high AND number_of_vehicles >= 0
        AND 255 NOT IN (low, high, average_speed, number_of_vehicles),
        false) AS ok
    FROM mended
)
SELECT date_trunc('month', date_time)::DATE AS month_start, sum(copies)::BIGINT AS input_rows,
       count(*) FILTER (ok) AS kept_rows, count(*) FILTER (ok AND repaired) AS repaired_rows,
       sum(if(ok, copies - 1, 0))::BIGINT AS repeated_rows,
       sum(if(ok, 0, copies))::BIGINT AS rejected_rows
FROM judged
GROUP BY ALL
