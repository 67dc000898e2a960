-- One row per city, province and calendar year.
-- Uses: city_years
SELECT * FROM city_years WHERE year IS NOT NULL
