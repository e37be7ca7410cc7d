WITH texts AS (
    SELECT text,
           regexp_replace(replace(lower(strip_accents(text)), 'ı', 'i'), '[\s\pZ]', '', 'g')
               AS folded
    FROM (SELECT results[1].formatted_address AS text FROM geocodes
          UNION SELECT district FROM districts)
)
SELECT geohash, district, contains(address.text, district) AS exact_match
FROM (FROM geocodes JOIN texts ON text = results[1].formatted_address) AS address
JOIN (FROM districts JOIN texts ON text = district) AS listed
    ON contains(address.folded, listed.folded)
