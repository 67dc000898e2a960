-- The rows of the coordinate sheet that are useless, suspect or repeated.
-- Uses: clean_coordinates
WITH usable AS (
    SELECT
        *,
        min(sheet_row) OVER (PARTITION BY city_raw) AS first_row,
        first((lon, lat)) OVER (PARTITION BY city_raw ORDER BY sheet_row) AS first_position
    FROM clean_coordinates
)
SELECT
    sheet.*,
    CASE WHEN usable.sheet_row IS NULL THEN 'unreadable'
         WHEN coalesce(usable.city_raw, '') = '' THEN 'unnamed'
         WHEN abs(usable.lat) > 90 AND abs(usable.lat) <= 180 AND abs(usable.lon) <= 90 THEN 'swapped'
         WHEN abs(usable.lat) > 90 OR abs(usable.lon) > 180 THEN 'off_globe'
         WHEN usable.lon = 0 AND usable.lat = 0 THEN 'placeholder'
         WHEN usable.sheet_row = first_row THEN NULL
         WHEN (usable.lon, usable.lat) = first_position THEN 'repeated'
         ELSE 'conflicting' END AS fault
FROM city_coords AS sheet LEFT JOIN usable ON usable.sheet_row = sheet.sheet_row
WHERE fault IS NOT NULL
