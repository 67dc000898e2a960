-- The monthly table over each file's latest delivery, with the number of daily rows behind each month.
WITH weather_rows AS ${latest_deliveries}
SELECT city, province, year_month, row_count, months.* EXCLUDE (id, city, province, year_month)
FROM ${monthly_table} AS months
JOIN (SELECT city, strftime(date, '%Y-%m') AS year_month, count(*) AS row_count FROM ${daily_table} GROUP BY ALL)
    USING (city, year_month)
