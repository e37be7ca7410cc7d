-- The non-blank lines, typed by position.
SELECT file_name, line_no, is_header,
       try_strptime(replace(fields[1], 'T', ' '), '%Y-%m-%d %H:%M:%S') AS date_time,
       try_cast(fields[2] AS FLOAT) AS longitude,
       try_cast(fields[3] AS FLOAT) AS latitude,
       fields[4] AS geohash,
       try_cast(regexp_extract(fields[5], '^-?[0-9]+$') AS INT) AS minimum_speed,
       try_cast(regexp_extract(fields[6], '^-?[0-9]+$') AS INT) AS maximum_speed,
       try_cast(regexp_extract(fields[7], '^-?[0-9]+$') AS INT) AS average_speed,
       try_cast(regexp_extract(fields[8], '^-?[0-9]+$') AS INT) AS number_of_vehicles
FROM {{chosen_lines}}
WHERE NOT is_blank
