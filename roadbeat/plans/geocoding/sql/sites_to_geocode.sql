SELECT geohash, coordinates, count(fetched_at) AS attempts, row_count
FROM {{site_positions}} LEFT JOIN {{all_answers}} USING (geohash)
GROUP BY ALL
HAVING count(location) = 0
