SELECT grouping(district, year, month, hour)::INT AS rolled_up, district, year, month, hour,
       count(*) AS row_count,
       avg(number_of_vehicles) AS avg_number_of_vehicles,
       avg(minimum_speed) AS avg_minimum_speed_km_h,
       avg(maximum_speed) AS avg_maximum_speed_km_h,
       avg(average_speed) AS avg_average_speed_km_h
FROM {{enrich_readings}}
GROUP BY CUBE (district, year, month, hour)
HAVING count(*) > 0
