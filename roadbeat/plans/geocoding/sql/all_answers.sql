SELECT geohash, results[1].formatted_address AS location, fetched_at, NULL::BIGINT AS lookup_id
FROM geocodes
UNION
SELECT geohash, results[1].formatted_address, fetched_at, lookup_id FROM geocode_updates
