-- Each city's runs of two or more dates with a reading above 150.
-- Uses: parse_observations
WITH polluted AS (
    SELECT city, date, max(aqi) AS peak, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS run
    FROM parse_observations
    WHERE date IS NOT NULL AND aqi > 150
    GROUP BY city, date
)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days, max(peak) AS peak_aqi
FROM polluted
GROUP BY city, run
HAVING count(*) >= 2
