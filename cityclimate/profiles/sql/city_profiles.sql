-- Each city's means, and its rows in each of the six datasets.
-- Uses: city_means, temperature_band, comfort_calendar, wind_rose
-- Uses: city_comfort_by_month, temperature_density, aqi_timeline
SELECT
    *,
    (SELECT count(*) FROM temperature_band WHERE city = own.city) AS band_rows,
    (SELECT count(*) FROM comfort_calendar WHERE city = own.city) AS calendar_rows,
    (SELECT count(*) FROM wind_rose WHERE city = own.city) AS rose_rows,
    (SELECT count(*) FROM city_comfort_by_month WHERE city = own.city) AS comfort_month_rows,
    (SELECT count(*) FROM temperature_density WHERE city = own.city) AS density_rows,
    (SELECT count(*) FROM aqi_timeline WHERE city = own.city) AS aqi_rows
FROM city_means AS own
