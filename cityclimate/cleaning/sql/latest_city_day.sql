-- The last received, then last loaded, observation of each city and date.
-- Uses: parse_observations
SELECT city, date, row_id, temp_high, temp_low, weather, wind_dir, wind_force, aqi, comfort
FROM weather_rows JOIN parse_observations USING (row_id)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY received_at DESC, row_id DESC) = 1
