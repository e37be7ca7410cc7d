-- Every valid geohash in the readings, paired with itself and with those that touch it.
WITH cells AS (FROM {{geohash_centres}} WHERE length(geohash) = 6)
SELECT own.geohash, other.geohash AS neighbour
FROM cells AS own JOIN cells AS other
    ON other.latitude BETWEEN own.latitude - 180 / 32768 AND own.latitude + 180 / 32768
       AND abs(other.longitude - own.longitude) <= 360 / 32768
