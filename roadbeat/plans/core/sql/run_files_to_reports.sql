WITH readings AS {{typed_lines}}
SELECT * FROM {{report_district_month_means}}
