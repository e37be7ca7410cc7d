WITH seen AS (
    SELECT geohash, count(*) AS row_count, count(latitude) > 0 AND count(longitude) > 0 AS placed
    FROM readings
    GROUP BY geohash
),
matches AS (SELECT geohash, count(*) AS named FROM {{address_districts}} GROUP BY geohash)
SELECT geohash,
       CASE WHEN geohash IS NULL THEN 'no_geohash'
            WHEN NOT placed THEN 'no_position'
            WHEN fetched_at IS NULL THEN 'not_looked_up'
            WHEN results[1].formatted_address IS NULL THEN 'no_address'
            WHEN named IS NULL THEN 'no_district'
            WHEN named > 1 THEN 'several_districts'
            ELSE 'ok' END AS outcome,
       row_count,
       CASE WHEN placed THEN row_count * coalesce(named, 0) ELSE 0 END AS enriched_rows
FROM seen LEFT JOIN geocodes USING (geohash) LEFT JOIN matches USING (geohash)
