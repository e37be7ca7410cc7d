SELECT geohash, min(date_time) OVER (PARTITION BY geohash) AS first_time, date_time AS last_time,
       average_speed, number_of_vehicles,
       date_time < max(date_time) OVER () - INTERVAL 30 DAYS AS silent
FROM {{stream_upsert_readings}}
QUALIFY date_time = max(date_time) OVER (PARTITION BY geohash)
