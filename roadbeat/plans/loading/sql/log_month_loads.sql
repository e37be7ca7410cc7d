WITH files AS (
    SELECT file_name, count(*) FILTER (NOT regexp_full_match(line_text, '[[:space:]]*')) AS lines
    FROM csv_lines
    GROUP BY file_name
), chosen AS (
    SELECT run_no, year::INT AS year, month::INT AS month,
           printf('%s%04d%02d_[0-9]{2}\.csv', prefix, year, month) AS pattern
    FROM (VALUES (1, 'readings_'), (2, 'traffic_')) AS runs(run_no, prefix),
         range(2020, 2023) AS years(year), range(1, 13) AS months(month)
)
SELECT run_no, year, month, if(count(file_name) > 0, 'saved', 'no_file') AS status,
       count(file_name) AS files, coalesce(sum(lines), 0)::BIGINT AS saved_rows
FROM chosen LEFT JOIN files ON regexp_full_match(file_name, pattern)
GROUP BY run_no, year, month
