WITH afterwards AS (
    SELECT source_file, false AS reloaded, geohash, number_of_vehicles
    FROM readings
    WHERE source_file NOT IN (SELECT file_name FROM {{chosen_lines}} WHERE file_name[9:12] = '2022')
    UNION ALL
    SELECT file_name, true, geohash, number_of_vehicles
    FROM {{typed_lines}}
    WHERE file_name[9:12] = '2022' AND NOT is_header
)
SELECT source_file, reloaded, count(*) AS row_count, count(DISTINCT geohash) AS sites,
       sum(number_of_vehicles)::BIGINT AS vehicles
FROM afterwards
GROUP BY ALL
