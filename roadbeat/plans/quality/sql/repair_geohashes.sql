SELECT geohash, repaired_geohash, count(*) AS row_count,
       count(*) FILTER (cell != repaired_geohash) AS outside_rows
FROM {{repaired_geohashes}}
GROUP BY ALL
