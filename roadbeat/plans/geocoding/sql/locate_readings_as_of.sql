SELECT readings.geohash, location, count(*) AS row_count,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM readings ASOF LEFT JOIN {{known_addresses}} AS known
    ON readings.geohash = known.geohash AND date_time >= fetched_at
GROUP BY ALL
