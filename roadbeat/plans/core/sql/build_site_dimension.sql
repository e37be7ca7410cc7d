SELECT district, geohash, coordinates, location
FROM {{site_positions}} JOIN {{address_districts}} USING (geohash)
