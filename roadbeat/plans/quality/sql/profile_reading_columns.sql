WITH cells AS (
    SELECT unnest([
        {column_name: 'date_time', text: date_time::VARCHAR, size: epoch(date_time)},
        {column_name: 'longitude', text: (longitude + 0)::VARCHAR, size: longitude},
        {column_name: 'latitude', text: (latitude + 0)::VARCHAR, size: latitude},
        {column_name: 'geohash', text: geohash, size: length(geohash)},
        {column_name: 'minimum_speed', text: minimum_speed::VARCHAR, size: minimum_speed},
        {column_name: 'maximum_speed', text: maximum_speed::VARCHAR, size: maximum_speed},
        {column_name: 'average_speed', text: average_speed::VARCHAR, size: average_speed},
        {column_name: 'number_of_vehicles', text: number_of_vehicles::VARCHAR,
         size: number_of_vehicles}
    ], recursive := true)
    FROM readings
),
names AS (SELECT column_name FROM (DESCRIBE readings) WHERE column_name != 'source_file')
SELECT column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       min(size) FILTER (NOT isnan(size)) AS min_value,
       max(size) FILTER (NOT isnan(size)) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
