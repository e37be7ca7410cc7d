SELECT date_time, year(date_time)::INT AS year, month(date_time)::INT AS month,
       hour(date_time)::INT AS hour, latitude, longitude, geohash,
       minimum_speed, maximum_speed, average_speed, number_of_vehicles, file_name AS source_file
FROM {{typed_lines}}
