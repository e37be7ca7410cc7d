SELECT DISTINCT update_id, district, date_time, year(date_time)::INT AS year,
       month(date_time)::INT AS month, hour(date_time)::INT AS hour, geohash, location,
       minimum_speed, maximum_speed, average_speed, number_of_vehicles
FROM reading_updates JOIN {{address_districts}} USING (geohash)
