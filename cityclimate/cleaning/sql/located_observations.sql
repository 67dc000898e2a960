-- Each observation once per coordinate row of its folder, with its province.
-- Uses: parse_observations, clean_coordinates, city_province_lookup
SELECT *
FROM weather_rows
JOIN parse_observations USING (row_id)
LEFT JOIN clean_coordinates USING (city_raw)
LEFT JOIN city_province_lookup USING (city)
