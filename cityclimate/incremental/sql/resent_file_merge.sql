-- The latest delivery of each file.
-- Uses: parse_observations
WITH held AS (
    SELECT * FROM weather_rows QUALIFY received_at = max(received_at) OVER (PARTITION BY city_raw, file_name)
)
SELECT city_raw, file_name, count(*) AS row_count, min(row_id) AS first_row_id,
       count(*) FILTER (comfort = '舒适') AS comfort_rows
FROM held JOIN parse_observations USING (row_id)
GROUP BY ALL
