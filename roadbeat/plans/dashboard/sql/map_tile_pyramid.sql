WITH tiled AS (
    SELECT *, unnest([geohash[:size] FOR size IN range(3, 7)]) AS tile
    FROM readings
    WHERE date_time IS NOT NULL AND regexp_full_match(geohash, '[0-9b-hjkmnp-z]{6}')
)
SELECT tile, year(date_time)::INT AS year, length(tile)::INT AS zoom,
       centre.latitude, centre.longitude, count(DISTINCT tiled.geohash) AS sites,
       count(*) AS row_count, avg(number_of_vehicles) AS avg_vehicles,
       avg(average_speed) AS avg_speed
FROM tiled JOIN {{geohash_centres}} AS centre ON centre.geohash = tile
GROUP BY ALL
