SELECT geohash, date_time, average_speed, median(average_speed) OVER alike AS usual_speed
FROM readings
WHERE geohash IS NOT NULL AND date_time IS NOT NULL AND average_speed > 0
WINDOW alike AS (PARTITION BY geohash, hour(date_time), isodow(date_time) >= 6)
QUALIFY count(*) OVER alike >= 5 AND average_speed < usual_speed / 2
