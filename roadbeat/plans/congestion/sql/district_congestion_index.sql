SELECT district, year, hour, sum(number_of_vehicles)::BIGINT AS vehicles,
       sum(greatest(p85 / average_speed, 1) * number_of_vehicles) / sum(number_of_vehicles)
           AS congestion_index
FROM {{enrich_readings}} JOIN {{site_speed_percentiles}} USING (geohash)
WHERE date_time IS NOT NULL AND average_speed > 0 AND number_of_vehicles > 0
GROUP BY ALL
