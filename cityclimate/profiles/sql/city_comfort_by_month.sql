-- Each city's comfortable days in the months that have any.
-- Uses: daily_table
SELECT city, strftime(date, '%Y-%m') AS year_month, count(*) AS days
FROM daily_table
WHERE date IS NOT NULL AND comfort = '舒适'
GROUP BY ALL
