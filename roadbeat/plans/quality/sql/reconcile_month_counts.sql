WITH copies AS (SELECT geohash, count(*) AS copies FROM {{build_site_dimension}} GROUP BY geohash)
SELECT year(date_time)::INT AS year, month(date_time)::INT AS month, count(*) AS input_rows,
       count(*) - count(copies) AS dropped_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS extra_rows,
       coalesce(sum(copies), 0)::BIGINT AS enriched_rows
FROM readings LEFT JOIN copies USING (geohash)
GROUP BY ALL
