SELECT geohash, row_count, latitude, longitude,
       results[1].formatted_address IS NULL AS needs_address
FROM {{site_positions}} LEFT JOIN geocodes USING (geohash)
