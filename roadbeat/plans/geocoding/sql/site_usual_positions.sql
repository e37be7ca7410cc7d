WITH usual AS (
    SELECT geohash, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon, count(*) AS sent
    FROM readings
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY geohash, lat, lon
    QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY sent DESC, lat DESC, lon DESC) = 1
)
SELECT geohash, lat AS latitude, lon AS longitude, sent / row_count AS share,
       CASE WHEN lat IS NOT NULL AND abs(mean.latitude) <= 90 AND abs(mean.longitude) <= 180
            THEN 2 * 6371000 * asin(sqrt(least(1,
                sin(radians(mean.latitude - lat) / 2) ^ 2
                + cos(radians(mean.latitude)) * cos(radians(lat))
                  * sin(radians(mean.longitude - lon) / 2) ^ 2))) END AS mean_offset_m
FROM usual RIGHT JOIN {{site_positions}} AS mean USING (geohash)
