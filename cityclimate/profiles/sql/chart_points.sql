-- Every point of every city's charts.
-- Uses: city_means, temperature_band, calendar_scores, wind_rose
-- Uses: city_comfort_by_month, temperature_density, aqi_timeline
SELECT city, 'high' AS series, date::VARCHAR AS label, NULL::DOUBLE AS x, temp_high AS value FROM temperature_band
UNION ALL SELECT city, 'low', date::VARCHAR, NULL, temp_low FROM temperature_band
UNION ALL SELECT city, 'comfortable', date::VARCHAR, NULL, is_comfort::DOUBLE FROM temperature_band
UNION ALL SELECT city, 'aqi', date::VARCHAR, NULL, aqi FROM aqi_timeline
UNION ALL SELECT city, 'calendar', printf('%02d-%02d', month, day), NULL, score FROM calendar_scores
UNION ALL SELECT city, 'wind', direction, NULL, days FROM wind_rose
UNION ALL SELECT city, 'comfort_days', year_month, NULL, days FROM city_comfort_by_month
UNION ALL SELECT city, 'density_' || measure, point::VARCHAR, x, density FROM temperature_density
UNION ALL SELECT city, 'mean', 'high', NULL, mean_high FROM city_means
UNION ALL SELECT city, 'mean', 'low', NULL, mean_low FROM city_means
