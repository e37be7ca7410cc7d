SELECT *
FROM reading_updates
WHERE geohash IS NOT NULL AND date_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY geohash, date_time ORDER BY received_at DESC, update_id DESC) = 1
