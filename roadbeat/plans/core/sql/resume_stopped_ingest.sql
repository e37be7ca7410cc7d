SELECT file_name, count(*) AS row_count, count(date_time) AS timed_rows,
       sum(number_of_vehicles)::BIGINT AS vehicles
FROM {{typed_lines}}
GROUP BY file_name
