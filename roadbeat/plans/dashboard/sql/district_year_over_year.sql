WITH months AS (
    SELECT district, year, month,
           avg(number_of_vehicles) AS avg_vehicles, avg(average_speed) AS avg_speed
    FROM {{enrich_readings}}
    WHERE date_time IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, later.avg_vehicles / nullif(earlier.avg_vehicles, 0) AS vehicles_ratio,
       later.avg_speed / nullif(earlier.avg_speed, 0) AS speed_ratio
FROM months AS later LEFT JOIN months AS earlier
    ON earlier.district = later.district
       AND earlier.year + 1 = later.year AND earlier.month = later.month
