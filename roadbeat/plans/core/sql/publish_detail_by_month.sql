SELECT date_trunc('month', date_time)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT geohash) AS sites, min(date_time) AS first_time, max(date_time) AS last_time
FROM {{enrich_readings}}
GROUP BY ALL
