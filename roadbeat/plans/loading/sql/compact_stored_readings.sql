-- The files are stated for the tightest packing. A month of over a million rows may have more.
SELECT date_trunc('month', date_time)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT geohash) AS sites, sum(number_of_vehicles)::BIGINT AS vehicles,
       ceil(count(*) / 1000000)::BIGINT AS files, least(count(*), 1000000) AS largest_file_rows
FROM readings
GROUP BY month_start
