WITH slots AS (
    SELECT geohash, year(date_time)::INT AS year, month(date_time)::INT AS month,
           hour(date_time) AS hour, avg(number_of_vehicles) AS vehicles
    FROM readings
    WHERE geohash IS NOT NULL AND date_time IS NOT NULL AND number_of_vehicles >= 0
    GROUP BY ALL
)
SELECT year, month, count(*) AS matched_slots, count(DISTINCT geohash) AS sites,
       sum(slots.vehicles) / nullif(sum(earlier.vehicles), 0) AS vehicles_ratio
FROM slots JOIN (SELECT * REPLACE (year + 1 AS year) FROM slots) AS earlier
    USING (geohash, year, month, hour)
GROUP BY ALL
