-- The mean comfort score of each city and day of the year.
-- Uses: daily_table
SELECT
    city,
    month(date)::INTEGER AS month,
    day(date) AS day,
    avg(CASE comfort WHEN '较冷' THEN 2 WHEN '舒适' THEN 5 WHEN '较热' THEN 3 END) AS score
FROM daily_table
WHERE date IS NOT NULL AND comfort != 'Unknown'
GROUP BY ALL
