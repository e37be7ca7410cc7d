-- Every reading with the cell of its position and its repaired geohash.
WITH coded AS (
    SELECT *, lower(trim(geohash, ' ')) AS tidied,
           CASE WHEN latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180
                     AND NOT (latitude = 0 AND longitude = 0)
                THEN list_sum([
                    (((floor(longitude::DOUBLE * 32768 / 360)::INT + 16384) >> i) % 2 * 2
                     + ((floor(latitude::DOUBLE * 32768 / 180)::INT + 16384) >> i) % 2) << (2 * i)
                    FOR i IN range(15)])::BIGINT END AS code
    FROM readings
)
SELECT * EXCLUDE (tidied, code),
       CASE WHEN code IS NOT NULL THEN array_to_string(
           [substr('0123456789bcdefghjkmnpqrstuvwxyz', (code >> bits) % 32 + 1, 1)
            FOR bits IN [25, 20, 15, 10, 5, 0]], '') END AS cell,
       if(regexp_full_match(tidied, '[0-9b-hjkmnp-z]{6}'), tidied, cell) AS repaired_geohash
FROM coded
