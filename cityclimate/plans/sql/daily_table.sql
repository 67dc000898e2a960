-- Every observation, typed and located.
-- Uses: located_observations
SELECT row_id AS id, city, province, date, weekday, temp_high, temp_low, weather, wind_force, wind_dir, aqi_raw,
       lon, lat, comfort
FROM located_observations
