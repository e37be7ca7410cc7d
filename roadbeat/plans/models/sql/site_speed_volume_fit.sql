SELECT geohash, count(*) AS row_count,
       CASE WHEN count(DISTINCT number_of_vehicles) > 1
            THEN regr_slope(average_speed, number_of_vehicles) END AS slope,
       CASE WHEN count(DISTINCT number_of_vehicles) > 1
            THEN regr_intercept(average_speed, number_of_vehicles) END AS intercept,
       CASE WHEN count(DISTINCT number_of_vehicles) > 1 AND count(DISTINCT average_speed) > 1
            THEN corr(average_speed, number_of_vehicles) ^ 2 END AS r_squared
FROM readings
WHERE geohash IS NOT NULL AND average_speed > 0 AND number_of_vehicles > 0
GROUP BY geohash
