-- The runs of three or more days with a high of at least 35.
-- Uses: latest_city_day
WITH marked AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS run
    FROM latest_city_day
    WHERE temp_high >= 35
)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days,
       max(temp_high) AS peak_high, first(date ORDER BY temp_high DESC, date) AS peak_date
FROM marked
GROUP BY city, run
HAVING count(*) >= 3
