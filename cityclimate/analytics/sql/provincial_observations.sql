-- The dated observations of cities that have a province, repeats included.
-- Uses: parse_observations, city_province_lookup
SELECT *, strftime(date, '%Y-%m') AS year_month
FROM parse_observations JOIN city_province_lookup USING (city)
WHERE province IS NOT NULL AND date IS NOT NULL
