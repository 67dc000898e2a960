-- The dated highs and lows, with the comfortable days marked.
-- Uses: daily_table
SELECT city, date, temp_high, temp_low, (temp_high + temp_low) / 2 AS temp_mid, comfort = '舒适' AS is_comfort
FROM daily_table
WHERE date IS NOT NULL
