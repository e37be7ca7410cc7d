WITH lines AS (
    SELECT *, strptime(file_name[9:14], '%Y%m') AS first_day,
           nullif(regexp_extract(line_text, '^"?(\d{4}-\d\d)', 1), '') AS dated
    FROM {{chosen_lines}}
)
SELECT year(first_day)::INT AS year, month(first_day)::INT AS month,
       count(DISTINCT file_name) AS files,
       files - count(*) FILTER (
           line_no = 1 AND lower(line_text) = 'date_time,longitude,latitude,geohash,'
               || 'minimum_speed,maximum_speed,average_speed,number_of_vehicles') AS bad_headers,
       count(line_no) AS line_count,
       count(dated) AS dated_lines,
       count(*) FILTER (dated != strftime(first_day, '%Y-%m')) AS foreign_lines
FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2023-01-01', INTERVAL 1 MONTH) AS months(first_day)
LEFT JOIN lines USING (first_day)
GROUP BY first_day
