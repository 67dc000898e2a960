-- The dated air quality readings.
-- Uses: located_observations
SELECT city, date, aqi FROM located_observations WHERE date IS NOT NULL
