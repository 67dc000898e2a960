-- The raw rows of each file's latest delivery.
SELECT * FROM weather_rows QUALIFY received_at = max(received_at) OVER (PARTITION BY city_raw, file_name)
