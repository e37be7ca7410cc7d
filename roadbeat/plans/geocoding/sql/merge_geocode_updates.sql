SELECT *
FROM {{all_answers}}
QUALIFY row_number() OVER (
    PARTITION BY geohash ORDER BY location IS NULL, fetched_at DESC, lookup_id DESC NULLS LAST) = 1
