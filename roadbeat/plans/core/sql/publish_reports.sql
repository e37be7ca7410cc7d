SELECT 'full' AS report, count(*) AS row_count, coalesce(sum(average_speed), 0)::DOUBLE AS check_sum
FROM {{enrich_readings}}
UNION ALL
SELECT 'avg', count(*), coalesce(sum(avg_average_speed_km_h), 0) FROM {{report_site_hour_means}}
UNION ALL
SELECT 'district', count(*), coalesce(sum(avg_average_speed_km_h), 0)
FROM {{report_district_month_means}}
UNION ALL
SELECT 'overall', count(*), coalesce(sum(avg_average_speed_km_h), 0)
FROM {{report_overall_month_means}}
UNION ALL
SELECT 'location', count(*), coalesce(sum(count), 0)::DOUBLE FROM {{report_location_counts}}
