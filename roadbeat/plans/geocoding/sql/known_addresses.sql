SELECT geohash, fetched_at, location
FROM {{all_answers}}
WHERE location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY geohash, fetched_at ORDER BY lookup_id DESC NULLS LAST) = 1
