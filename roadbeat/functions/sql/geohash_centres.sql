-- The centre of every valid geohash in the readings and of its prefixes. Each bit halves the
-- rectangle, longitude first.
WITH tiles AS (
    SELECT DISTINCT unnest([geohash[:size] FOR size IN range(3, 7)]) AS geohash
    FROM (SELECT DISTINCT geohash FROM readings)
    WHERE regexp_full_match(geohash, '[0-9b-hjkmnp-z]{6}')
),
halvings AS (
    SELECT geohash, i,
           (((instr('0123456789bcdefghjkmnpqrstuvwxyz', geohash[i // 5 + 1]) - 1)
             >> (4 - i % 5)) % 2
            * 2 - 1) / 2 ^ (i // 2) AS move
    FROM (SELECT geohash, unnest(range(5 * length(geohash))) AS i FROM tiles)
)
SELECT geohash, 45 * sum(move) FILTER (i % 2 = 1) AS latitude,
       90 * sum(move) FILTER (i % 2 = 0) AS longitude
FROM halvings
GROUP BY geohash
