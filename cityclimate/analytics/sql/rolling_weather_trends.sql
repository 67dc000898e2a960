-- Means over the 7 and 30 calendar days that end on each date.
-- Uses: latest_city_day
SELECT
    city,
    date,
    avg((temp_high + temp_low) / 2) OVER last_7 AS temp_7d,
    avg((temp_high + temp_low) / 2) OVER last_30 AS temp_30d,
    avg(aqi) OVER last_7 AS aqi_7d,
    count(*) FILTER (comfort = '舒适') OVER last_30 AS comfort_30d
FROM latest_city_day
WINDOW last_7 AS (PARTITION BY city ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY city ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
