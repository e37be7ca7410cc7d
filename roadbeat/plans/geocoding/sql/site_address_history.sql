WITH starts AS (
    FROM {{known_addresses}}
    QUALIFY location IS DISTINCT FROM lag(location) OVER (PARTITION BY geohash ORDER BY fetched_at)
)
SELECT geohash, (row_number() OVER in_time)::INT AS version_no, location,
       fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY geohash ORDER BY fetched_at)
