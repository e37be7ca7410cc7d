WITH entries AS (
    SELECT geohash, unnest(results) AS entry, generate_subscripts(results, 1)::INT AS result_no
    FROM geocodes
),
earliest AS (
    SELECT geohash, district, result_no
    FROM entries JOIN districts ON contains(entry.formatted_address, district)
    QUALIFY result_no = min(result_no) OVER (PARTITION BY geohash)
)
SELECT geohash, district, result_no FROM geocodes LEFT JOIN earliest USING (geohash)
