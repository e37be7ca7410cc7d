WITH readings AS (SELECT geohash FROM geocodes),
named AS {{address_districts}},
votes AS (
    SELECT area.geohash, district, count(*) AS votes
    FROM {{geohash_areas}} AS area JOIN named ON named.geohash = neighbour
    WHERE area.geohash != neighbour
    GROUP BY ALL
),
winners AS (
    SELECT geohash, district AS likely_district, votes
    FROM votes
    QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY votes DESC, district) = 1
)
SELECT geohash, district, likely_district, winners.votes
FROM named ANTI JOIN votes USING (geohash, district) JOIN winners USING (geohash)
WHERE winners.votes >= 2
