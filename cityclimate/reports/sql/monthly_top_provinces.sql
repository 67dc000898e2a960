-- The three provinces with the highest mean in each month.
-- Uses: province_month_table
SELECT
    year_month,
    (row_number() OVER (PARTITION BY year_month ORDER BY avg_comfort_days DESC, province))::INTEGER AS rank,
    province,
    avg_comfort_days
FROM province_month_table
QUALIFY rank <= 3
