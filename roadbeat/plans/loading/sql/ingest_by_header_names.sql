WITH lines AS {{chosen_lines}},
ordered AS (
    SELECT line.file_name, line.line_no,
           CASE WHEN header.file_name IS NULL THEN line.fields
                ELSE [line.fields[list_position(header.names, name)]
                      FOR name IN ['date_time', 'longitude', 'latitude', 'geohash', 'minimum_speed',
                                   'maximum_speed', 'average_speed', 'number_of_vehicles']]
           END AS fields
    FROM lines AS line
    LEFT JOIN (SELECT file_name, [lower(f) FOR f IN fields] AS names
               FROM lines WHERE line_no = 1 AND is_header) AS header
        ON line.file_name = header.file_name
    WHERE NOT line.is_blank AND NOT line.is_header
)
SELECT file_name, line_no,
       try_strptime(replace(fields[1], 'T', ' '), '%Y-%m-%d %H:%M:%S') AS date_time,
       try_cast(fields[2] AS FLOAT) AS longitude,
       try_cast(fields[3] AS FLOAT) AS latitude,
       fields[4] AS geohash,
       try_cast(regexp_extract(fields[5], '^-?[0-9]+$') AS INT) AS minimum_speed,
       try_cast(regexp_extract(fields[6], '^-?[0-9]+$') AS INT) AS maximum_speed,
       try_cast(regexp_extract(fields[7], '^-?[0-9]+$') AS INT) AS average_speed,
       try_cast(regexp_extract(fields[8], '^-?[0-9]+$') AS INT) AS number_of_vehicles
FROM ordered
