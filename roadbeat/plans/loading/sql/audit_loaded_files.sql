WITH kinds AS (
    SELECT *, try_strptime(regexp_extract(source_file, '^traffic_(\d{6})_\d\d\.csv$', 1), '%Y%m')
                  AS first_day
    FROM (SELECT *, count(*) AS copies FROM readings GROUP BY ALL)
)
SELECT source_file, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       min(copies) AS times_loaded,
       CASE WHEN first_day IS NOT NULL
            THEN coalesce(sum(copies) FILTER (date_time < first_day), 0)::BIGINT END AS late_rows
FROM kinds
GROUP BY source_file, first_day
