SELECT district, hour,
       avg(number_of_vehicles) FILTER (year = 2020) AS vehicles_2020,
       avg(number_of_vehicles) FILTER (year = 2021) AS vehicles_2021,
       avg(number_of_vehicles) FILTER (year = 2022) AS vehicles_2022,
       avg(average_speed) FILTER (year = 2020) AS speed_2020,
       avg(average_speed) FILTER (year = 2021) AS speed_2021,
       avg(average_speed) FILTER (year = 2022) AS speed_2022
FROM {{enrich_readings}}
WHERE year BETWEEN 2020 AND 2022
GROUP BY ALL
