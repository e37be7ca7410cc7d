SELECT location, count(*) AS count FROM {{enrich_readings}} GROUP BY location
