SELECT geohash, results[1].formatted_address AS location, district
FROM geocodes JOIN districts ON contains(results[1].formatted_address, district)
