-- Each province month's cities and their mean comfortable days.
-- Uses: monthly_table
SELECT
    row_number() OVER (ORDER BY province, year_month) - 1 AS id,
    province,
    year_month,
    count(DISTINCT city) AS city_count,
    avg(comfort_days::DOUBLE) AS avg_comfort_days
FROM monthly_table
GROUP BY province, year_month
