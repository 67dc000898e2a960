-- The exact comfortable rows, cities and city days per province and month, with totals.
-- Uses: provincial_observations
SELECT coalesce(province, 'all') AS province, coalesce(year_month, 'all') AS year_month, count(*) AS row_count,
       count(DISTINCT city) AS cities, count(DISTINCT (city, date)) AS city_days
FROM provincial_observations
WHERE comfort = '舒适'
GROUP BY CUBE (province, year_month)
