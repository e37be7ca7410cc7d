WITH speeds AS {{hourly_speeds}},
pairs AS (SELECT *, unnest([0, 1]) AS lag_hours FROM {{geohash_areas}} WHERE geohash != neighbour)
SELECT pairs.*, count(*) AS paired_hours,
       CASE WHEN count(DISTINCT own.speed) > 1 AND count(DISTINCT other.speed) > 1
            THEN corr(own.speed, other.speed) END AS correlation
FROM pairs
JOIN speeds AS own ON own.geohash = pairs.geohash
JOIN speeds AS other
    ON other.geohash = neighbour AND other.hour_start = own.hour_start + to_hours(lag_hours)
GROUP BY ALL
HAVING count(*) >= 24
