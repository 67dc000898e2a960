-- The city days with more than one row.
-- Uses: parse_observations
SELECT
    city,
    date,
    count(*) AS row_count,
    count(DISTINCT (city_raw, file_name)) AS files,
    count(DISTINCT (temp_high, temp_low, aqi)) AS versions,
    greatest(count(*) FILTER (comfort = '舒适') - 1, 0) AS extra_comfort_days
FROM weather_rows JOIN parse_observations USING (row_id)
WHERE date IS NOT NULL
GROUP BY city, date
HAVING count(*) > 1
