WITH dated AS (
    SELECT *, date_time::DATE AS day FROM {{enrich_readings}} WHERE date_time IS NOT NULL
)
SELECT DISTINCT district, day,
       avg(average_speed) OVER (PARTITION BY district, day) AS avg_speed,
       avg(average_speed) OVER (
           PARTITION BY district ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS avg_speed_7d,
       (sum(number_of_vehicles) OVER (PARTITION BY district, year ORDER BY day))::BIGINT
           AS vehicles_ytd
FROM dated
