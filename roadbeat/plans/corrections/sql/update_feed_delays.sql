WITH messages AS (
    SELECT *, date_diff('hour', date_trunc('hour', date_time), date_trunc('hour', received_at))
                  AS delay
    FROM (SELECT *, count(*) AS deliveries FROM reading_updates GROUP BY ALL)
    WHERE date_time IS NOT NULL
)
SELECT year(date_time)::INT AS year, month(date_time)::INT AS month, count(*) AS messages,
       sum(deliveries - 1)::BIGINT AS redeliveries,
       quantile_disc(delay, 0.5) AS p50_hours, quantile_disc(delay, 0.9) AS p90_hours,
       quantile_disc(delay, 0.99) AS p99_hours, max(delay) AS max_hours,
       max(received_at) AS last_received
FROM messages
GROUP BY ALL
