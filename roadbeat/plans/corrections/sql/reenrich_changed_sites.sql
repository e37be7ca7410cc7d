WITH earlier AS (
    SELECT geohash, district, row_count, location
    FROM {{site_positions}} JOIN {{address_districts}} USING (geohash)
), later AS (
    SELECT geohash, district, row_count, location
    FROM {{site_positions}}
    JOIN {{merge_geocode_updates}} USING (geohash)
    JOIN districts ON contains(location, district)
)
SELECT geohash, district,
       coalesce(earlier.row_count, 0) AS rows_before, coalesce(later.row_count, 0) AS rows_after,
       earlier.location AS location_before, later.location AS location_after
FROM earlier FULL JOIN later USING (geohash, district)
