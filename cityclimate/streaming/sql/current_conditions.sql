-- Each city's newest observation.
-- Uses: latest_city_day
SELECT city, date, row_id, temp_high, temp_low, aqi, comfort
FROM latest_city_day
QUALIFY date = max(date) OVER (PARTITION BY city)
