WITH banded AS (
    SELECT district, year, least(average_speed // 10 * 10, 120) AS band_from, number_of_vehicles
    FROM {{enrich_readings}}
    WHERE date_time IS NOT NULL AND average_speed > 0 AND number_of_vehicles > 0
),
grid AS (
    SELECT *, unnest(range(0, 130, 10))::INT AS band_from
    FROM (SELECT district, year, sum(number_of_vehicles) AS total FROM banded GROUP BY ALL)
)
SELECT district, year, band_from, count(number_of_vehicles) AS row_count,
       coalesce(sum(number_of_vehicles), 0)::BIGINT AS vehicles, vehicles / total AS vehicle_share
FROM grid LEFT JOIN banded USING (district, year, band_from)
GROUP BY district, year, band_from, total
