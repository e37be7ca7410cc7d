SELECT year(date_time)::INT AS year, month(date_time)::INT AS month, count(*) AS row_count,
       count(*) FILTER (swapped) AS swapped_rows,
       avg(if(swapped, maximum_speed, minimum_speed)) AS avg_minimum_speed_km_h,
       avg(if(swapped, minimum_speed, maximum_speed)) AS avg_maximum_speed_km_h
FROM (SELECT *, minimum_speed > maximum_speed AS swapped FROM readings)
GROUP BY ALL
