WITH sites AS {{site_positions}},
distances AS (
    SELECT geohash, point_id, formatted_address AS location,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(p.latitude - s.latitude) / 2) ^ 2
               + cos(radians(s.latitude)) * cos(radians(p.latitude))
                 * sin(radians(p.longitude - s.longitude) / 2) ^ 2))) AS distance_m
    FROM (FROM sites WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS s
    JOIN (FROM address_points WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS p
        ON p.latitude BETWEEN s.latitude - 0.01 AND s.latitude + 0.01
    WHERE formatted_address IS NOT NULL
),
nearest AS (
    FROM distances
    WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY distance_m, point_id) = 1
)
SELECT geohash, point_id, location, distance_m FROM sites LEFT JOIN nearest USING (geohash)
