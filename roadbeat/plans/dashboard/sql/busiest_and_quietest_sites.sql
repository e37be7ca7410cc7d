WITH means AS (
    SELECT geohash, year(date_time)::INT AS year, avg(number_of_vehicles) AS avg_vehicles
    FROM readings
    WHERE geohash IS NOT NULL AND date_time IS NOT NULL
    GROUP BY ALL
    HAVING count(number_of_vehicles) >= 24
),
ranked AS (
    SELECT *, 'most' AS side,
           row_number() OVER (PARTITION BY year ORDER BY avg_vehicles DESC, geohash) AS place
    FROM means
    UNION ALL
    SELECT *, 'least', row_number() OVER (PARTITION BY year ORDER BY avg_vehicles, geohash)
    FROM means
)
SELECT year, side, place::INT AS place, geohash, avg_vehicles,
       results[1].formatted_address AS location
FROM ranked LEFT JOIN geocodes USING (geohash)
WHERE place <= 10
