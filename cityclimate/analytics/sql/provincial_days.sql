-- The city days of cities that have a province.
-- Uses: latest_city_day, city_province_lookup
SELECT *, strftime(date, '%Y-%m') AS year_month
FROM latest_city_day JOIN city_province_lookup USING (city)
WHERE province IS NOT NULL
