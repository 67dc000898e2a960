-- The pairs of sky and wind text with at least 0.2% of the rows that have both.
SELECT weather, wind_raw, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM weather_rows
WHERE weather != '' AND wind_raw != ''
GROUP BY weather, wind_raw
QUALIFY estimated_rows * 500 >= total_rows
