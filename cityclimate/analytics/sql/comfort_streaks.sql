-- Each city's runs of comfortable days, and the longest of them.
-- Uses: latest_city_day
WITH marked AS (
    SELECT city, date, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS run
    FROM latest_city_day
    WHERE comfort = '舒适'
), runs AS (
    SELECT city, count(*)::INTEGER AS days, min(date) AS start_date, max(date) AS end_date
    FROM marked
    GROUP BY city, run
)
SELECT city, count(days) OVER (PARTITION BY city) AS streaks, coalesce(days, 0) AS longest_days, start_date, end_date
FROM (SELECT DISTINCT city FROM latest_city_day) LEFT JOIN runs USING (city)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY days DESC, start_date) = 1
