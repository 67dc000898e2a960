-- One row per city and province over all months, labelled 2024.
-- Uses: city_years
SELECT row_number() OVER (ORDER BY city, province) - 1 AS id, * EXCLUDE (months) REPLACE (2024 AS year)
FROM (SELECT * FROM city_years WHERE year IS NULL)
