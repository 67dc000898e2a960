-- The sheet's rows that have both numbers, with trimmed names.
WITH trimmed AS (
    SELECT
        sheet_row,
        regexp_replace(city_raw, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS city_raw,
        regexp_replace(lon, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS east,
        regexp_replace(lat, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS north
    FROM city_coords
)
SELECT sheet_row, city_raw, try_cast(east AS DOUBLE) AS lon, try_cast(north AS DOUBLE) AS lat
FROM trimmed
WHERE regexp_full_match(east, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(lon)
  AND regexp_full_match(north, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(lat)
