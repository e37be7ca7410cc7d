SELECT district, density_from, count(*) AS row_count,
       avg(number_of_vehicles / average_speed) AS density,
       avg(number_of_vehicles) AS flow, flow / density AS speed
FROM {{enrich_readings}}
JOIN (SELECT 2 ^ range AS density_from FROM range(-32, 32))
    ON number_of_vehicles / average_speed >= density_from
       AND number_of_vehicles / average_speed < 2 * density_from
WHERE average_speed > 0 AND number_of_vehicles > 0
GROUP BY district, density_from
