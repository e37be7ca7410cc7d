WITH grid AS (
    SELECT geohash,
           unnest(range(TIMESTAMP '2020-01-01', TIMESTAMP '2023-01-01', INTERVAL 1 MONTH))
               AS first_day
    FROM (SELECT DISTINCT geohash FROM readings WHERE geohash IS NOT NULL)
)
SELECT geohash, year(first_day)::INT AS year, month(first_day)::INT AS month,
       count(DISTINCT date_trunc('hour', date_time)) AS hours_reported,
       hours_reported / (24 * day(last_day(first_day))) AS coverage
FROM grid LEFT JOIN (SELECT *, date_trunc('month', date_time) AS first_day FROM readings)
    USING (geohash, first_day)
GROUP BY geohash, first_day
