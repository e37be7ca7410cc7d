SELECT geohash, date_trunc('hour', date_time) AS hour_start, avg(average_speed) AS speed
FROM readings
WHERE geohash IS NOT NULL AND date_time IS NOT NULL AND average_speed > 0
GROUP BY ALL
