WITH parsed AS (
    SELECT geohash,
           [trim(piece, ' ') FOR piece IN split(results[1].formatted_address, ',')] AS pieces,
           CASE WHEN contains(pieces[-2], '/') THEN regexp_extract(
               pieces[-2], '(?s)^(?:(\d{5}) )?(.*)/([^/]*)$', ['code', 'name', 'city']) END AS place
    FROM geocodes
    WHERE results[1].formatted_address IS NOT NULL
)
SELECT geohash, nullif(place.code, '') AS postcode, place.name AS district_name, place.city AS city,
       pieces[-1] AS country,
       coalesce(place.name || '/' || place.city || ', ' || pieces[-1] IN (FROM districts), false)
           AS listed
FROM parsed
