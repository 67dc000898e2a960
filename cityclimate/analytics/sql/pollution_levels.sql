-- Each city month's days per air quality band.
-- Uses: latest_city_day
SELECT
    city,
    strftime(date, '%Y-%m') AS year_month,
    count(*) FILTER (aqi <= 50) AS excellent,
    count(*) FILTER (aqi > 50 AND aqi <= 100) AS good,
    count(*) FILTER (aqi > 100 AND aqi <= 150) AS light,
    count(*) FILTER (aqi > 150 AND aqi <= 200) AS moderate,
    count(*) FILTER (aqi > 200 AND aqi <= 300) AS heavy,
    count(*) FILTER (aqi > 300) AS severe,
    count(*) FILTER (aqi IS NULL) AS unknown,
    max(aqi) AS peak_aqi
FROM latest_city_day
GROUP BY ALL
