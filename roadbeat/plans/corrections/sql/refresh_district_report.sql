SELECT district, month(date_time)::INT AS month, year(date_time)::INT AS year,
       count(*) AS row_count,
       count(*) FILTER (starts_with(source_file, 'traffic_202212')) AS new_rows,
       avg(number_of_vehicles) AS avg_number_of_vehicles,
       avg(minimum_speed) AS avg_minimum_speed_km_h,
       avg(maximum_speed) AS avg_maximum_speed_km_h,
       avg(average_speed) AS avg_average_speed_km_h
FROM readings JOIN {{build_site_dimension}} USING (geohash)
GROUP BY ALL
