WITH ranked AS (
    SELECT district, year, month, avg(average_speed) AS avg_speed,
           (rank() OVER (PARTITION BY year, month ORDER BY avg(average_speed)))::INT AS speed_rank
    FROM {{enrich_readings}}
    WHERE date_time IS NOT NULL AND average_speed IS NOT NULL
    GROUP BY district, year, month
)
SELECT later.*, earlier.speed_rank AS previous_rank
FROM ranked AS later LEFT JOIN ranked AS earlier
    ON earlier.district = later.district
       AND earlier.year * 12 + earlier.month + 1 = later.year * 12 + later.month
