-- The daily table as CSV gives it back: an empty text has become null.
-- Uses: daily_table
SELECT * REPLACE (nullif(province, '') AS province, nullif(weather, '') AS weather, nullif(aqi_raw, '') AS aqi_raw)
FROM daily_table
