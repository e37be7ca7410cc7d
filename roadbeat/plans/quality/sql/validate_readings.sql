WITH judged AS (
    SELECT source_file,
           date_time IS NULL OR year(date_time) NOT BETWEEN 2020 AND 2022 AS bad_time,
           geohash IS NULL OR NOT regexp_full_match(geohash, '[0-9b-hjkmnp-z]{6}') AS bad_geohash,
           latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180
               OR (latitude = 0 AND longitude = 0) AS bad_position,
           list_count([minimum_speed, maximum_speed, average_speed, number_of_vehicles]) < 4
               AS missing_measure,
           least(minimum_speed, maximum_speed, average_speed, number_of_vehicles, 0) < 0
               AS negative_measure,
           list_count([minimum_speed, maximum_speed, average_speed]) = 3
               AND (minimum_speed > average_speed OR average_speed > maximum_speed) AS speed_order
    FROM readings
)
SELECT source_file, rule, count(*) FILTER (broken) AS violations, count(*) AS row_count
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (source_file)) INTO NAME rule VALUE broken)
GROUP BY ALL
