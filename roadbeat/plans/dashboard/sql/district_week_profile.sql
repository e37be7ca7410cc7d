SELECT *, vehicles / sum(vehicles) OVER (PARTITION BY district) AS vehicle_share
FROM (
    SELECT district, isodow(date_time)::INT AS weekday, hour, count(*) AS row_count,
           sum(number_of_vehicles)::BIGINT AS vehicles,
           sum(average_speed::BIGINT * number_of_vehicles) / vehicles AS weighted_speed
    FROM {{enrich_readings}}
    WHERE date_time IS NOT NULL AND average_speed > 0 AND number_of_vehicles > 0
    GROUP BY ALL
)
