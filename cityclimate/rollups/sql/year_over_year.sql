-- Each city month minus the same month a year earlier.
-- Uses: monthly_table
SELECT
    later.city,
    later.province,
    later.year_month,
    later.comfort_days,
    later.comfort_days - earlier.comfort_days AS comfort_change,
    round(later.temp_mean - earlier.temp_mean, 2) AS temp_change,
    round(later.aqi - earlier.aqi, 2) AS aqi_change
FROM monthly_table AS later
LEFT JOIN monthly_table AS earlier
  ON earlier.city = later.city
 AND (earlier.year_month || '-01')::DATE + INTERVAL 1 YEAR = (later.year_month || '-01')::DATE
