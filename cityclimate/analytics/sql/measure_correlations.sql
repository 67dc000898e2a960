-- Pearson's coefficient of each two measures within each city.
-- Uses: latest_city_day
WITH readings AS (
    SELECT city, date, unnest(['aqi', 'temp_high', 'temp_low', 'wind_force']) AS measure,
           unnest([aqi, temp_high, temp_low, wind_force]) AS value
    FROM latest_city_day
)
SELECT
    city,
    a.measure AS measure_a,
    b.measure AS measure_b,
    count(a.value + b.value) AS days,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
          AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
         THEN corr(a.value, b.value) END AS correlation
FROM readings AS a JOIN readings AS b USING (city, date)
WHERE a.measure < b.measure
GROUP BY ALL
