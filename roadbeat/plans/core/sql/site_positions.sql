SELECT geohash, count(*) AS row_count,
       avg(latitude::DOUBLE) AS latitude, avg(longitude::DOUBLE) AS longitude,
       (avg(readings.latitude::DOUBLE) || ',' || avg(readings.longitude::DOUBLE))
           .replace('inf', 'Infinity').replace('nan', 'NaN') AS coordinates
FROM readings
WHERE geohash IS NOT NULL
GROUP BY geohash
HAVING count(readings.latitude) > 0 AND count(readings.longitude) > 0
