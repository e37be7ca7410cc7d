-- The lines of the monthly files for 2020 to 2022, with their fields unquoted and empty ones null.
SELECT file_name, line_no, line_text,
       regexp_full_match(line_text, '[[:space:]]*') AS is_blank,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(
               CASE WHEN regexp_full_match(field, '".*"') THEN replace(field[2:-2], '""', '"')
                    ELSE field END, '')) AS fields,
       coalesce(lower(fields[1]) = 'date_time', false) AS is_header
FROM csv_lines
WHERE regexp_full_match(file_name, 'traffic_202[012](0[1-9]|1[0-2])_[0-9]{2}\.csv')
