-- All highs and all lows of each province month in rising order: what the quantiles estimate from.
-- Uses: daily_table
SELECT province, strftime(date, '%Y-%m') AS year_month, measure, list(value ORDER BY value) AS readings
FROM (SELECT *, unnest(['high', 'low']) AS measure, unnest([temp_high, temp_low]) AS value FROM daily_table)
WHERE province IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
