-- The dated observations without repeats, with their province.
-- Uses: parse_observations, city_province_lookup
SELECT DISTINCT city, province, date, temp_high, temp_low, wind_dir, wind_force, aqi
FROM parse_observations LEFT JOIN city_province_lookup USING (city)
WHERE date IS NOT NULL
