-- How many days after each month's end its rows arrived.
-- Uses: parse_observations
WITH delays AS (
    SELECT strftime(date, '%Y-%m') AS year_month, (received_at::DATE - last_day(date))::INTEGER AS delay
    FROM weather_rows JOIN parse_observations USING (row_id)
    WHERE date IS NOT NULL
)
SELECT
    year_month,
    count(*) AS row_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY year_month
