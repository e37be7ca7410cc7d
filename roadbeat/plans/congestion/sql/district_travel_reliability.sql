WITH ratios AS (
    SELECT district, year, geohash,
           CASE WHEN isodow(date_time) >= 6 THEN 'weekend'
                WHEN hour < 10 THEN 'morning'
                WHEN hour < 16 THEN 'midday'
                ELSE 'evening' END AS period,
           quantile_disc(average_speed, 0.5) / quantile_disc(average_speed, 0.2) AS ratio,
           sum(number_of_vehicles) AS vehicles
    FROM {{enrich_readings}}
    WHERE hour BETWEEN 6 AND 19 AND average_speed > 0 AND number_of_vehicles > 0
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT district, year, period, count(*) AS sites, count(*) FILTER (ratio < 1.5) AS reliable_sites,
       sum(if(ratio < 1.5, vehicles, 0)) / sum(vehicles) AS reliable_vehicle_share,
       max(ratio) AS worst_ratio
FROM ratios
GROUP BY ALL
