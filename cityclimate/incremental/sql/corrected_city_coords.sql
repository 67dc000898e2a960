-- The coordinate sheet after the changes before the time that the enclosing statement names in "deadline".
WITH lines AS (
    SELECT sheet_row, city_raw, lon, lat, NULL AS changed_at, NULL AS change_id FROM city_coords
    UNION ALL
    SELECT change_id, city_raw, lon, lat, changed_at, change_id FROM city_coord_changes
    WHERE city_raw IS NOT NULL AND changed_at < (FROM deadline)
)
SELECT sheet_row, city_raw, lon, lat
FROM lines
QUALIFY rank() OVER (
    PARTITION BY regexp_replace(city_raw, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
