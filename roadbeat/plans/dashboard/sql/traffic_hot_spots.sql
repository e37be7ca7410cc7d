WITH cells AS (
    SELECT geohash, year(date_time)::INT AS year, avg(number_of_vehicles) AS avg_vehicles
    FROM readings
    WHERE date_time IS NOT NULL AND number_of_vehicles >= 0
          AND regexp_full_match(geohash, '[0-9b-hjkmnp-z]{6}')
    GROUP BY ALL
),
city AS (SELECT year, avg(avg_vehicles) AS level FROM cells GROUP BY year)
SELECT own.*, count(*)::INT AS area_cells, avg(other.avg_vehicles) AS area_vehicles,
       avg(other.avg_vehicles) / nullif(any_value(city.level), 0) AS city_ratio
FROM cells AS own
JOIN {{geohash_areas}} AS area ON area.geohash = own.geohash
JOIN cells AS other ON other.geohash = area.neighbour AND other.year = own.year
JOIN city ON city.year = own.year
GROUP BY ALL
