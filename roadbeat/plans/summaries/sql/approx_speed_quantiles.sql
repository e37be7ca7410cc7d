SELECT district, year, month, count(*) AS row_count, quantile_disc(average_speed, 0.15) AS p15,
       quantile_disc(average_speed, 0.5) AS p50, quantile_disc(average_speed, 0.85) AS p85
FROM {{enrich_readings}}
WHERE date_time IS NOT NULL AND average_speed > 0
GROUP BY ALL
