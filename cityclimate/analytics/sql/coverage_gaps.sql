-- The runs of dates missing from each city's record.
-- Uses: latest_city_day
SELECT city, previous + 1 AS gap_start, date - 1 AS gap_end, (date - previous - 1)::INTEGER AS missing_days
FROM (SELECT city, date, lag(date) OVER (PARTITION BY city ORDER BY date) AS previous FROM latest_city_day)
WHERE date - previous > 1
