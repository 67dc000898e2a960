-- The mean comfortable days per city in each month.
-- Uses: monthly_table
SELECT
    year_month,
    year_month[:4] || '年' || year_month[6:] || '月' AS label,
    year_month[6:] AS month_number,
    round_even(avg(comfort_days * 10::DOUBLE), 0) / 10 AS mean_comfort_days
FROM monthly_table
GROUP BY year_month
