SELECT file_name, line_no,
       CASE
           WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}')
               THEN 'bad_shape'
           WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
                OR try_strptime(replace(fields[1], 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL
               THEN 'bad_time'
           WHEN fields[4] IS NULL THEN 'no_geohash'
           WHEN list_bool_or([NOT regexp_full_match(f, '-?\d+(\.\d+)?') FOR f IN fields[2:3]])
               THEN 'bad_position'
           WHEN list_bool_or([try_cast(regexp_extract(f, '^-?\d+$') AS INT) IS NULL
                              FOR f IN fields[5:8] IF f IS NOT NULL])
               THEN 'bad_measure'
       END AS reason,
       line_text
FROM {{chosen_lines}}
WHERE NOT is_blank AND NOT is_header AND reason IS NOT NULL
