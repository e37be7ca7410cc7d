SELECT geohash, count(*) AS row_count,
       avg(latitude::DOUBLE) AS latitude, avg(longitude::DOUBLE) AS longitude,
       count(DISTINCT (r.latitude, r.longitude))
           FILTER (r.latitude IS NOT NULL AND r.longitude IS NOT NULL) AS positions,
       max(r.latitude::DOUBLE) - min(r.latitude::DOUBLE) AS latitude_span,
       max(r.longitude::DOUBLE) - min(r.longitude::DOUBLE) AS longitude_span
FROM readings AS r
GROUP BY geohash
