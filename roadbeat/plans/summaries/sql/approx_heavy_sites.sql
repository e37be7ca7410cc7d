SELECT district, geohash, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY district))::BIGINT AS district_rows
FROM {{enrich_readings}}
GROUP BY district, geohash
QUALIFY estimated_rows >= 0.05 * district_rows
