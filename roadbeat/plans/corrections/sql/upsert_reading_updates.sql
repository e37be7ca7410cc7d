WITH winners AS {{stream_upsert_readings}}
SELECT * EXCLUDE (source_file), NULL::BIGINT AS update_id
FROM readings ANTI JOIN winners USING (geohash, date_time)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM winners
