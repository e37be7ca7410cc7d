SELECT date_time, year(date_time)::INT AS year, month(date_time)::INT AS month,
       hour(date_time)::INT AS hour, minimum_speed, maximum_speed, average_speed,
       number_of_vehicles, district, geohash, coordinates, location
FROM readings JOIN {{build_site_dimension}} USING (geohash)
