SELECT geohash, count(*) AS row_count, quantile_cont(average_speed, 0.15) AS p15,
       quantile_cont(average_speed, 0.5) AS p50, quantile_cont(average_speed, 0.85) AS p85
FROM readings
WHERE geohash IS NOT NULL AND average_speed > 0
GROUP BY geohash
