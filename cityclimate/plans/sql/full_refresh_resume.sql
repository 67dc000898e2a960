-- The rows of each output of the batch, and the run that writes it.
-- Uses: daily_table, monthly_table, yearly_table, province_month_table, statistics_report, comfort_city_points
SELECT 'daily' AS output, 1 AS written_in_run, count(*) AS row_count FROM daily_table
UNION ALL SELECT 'monthly', 1, count(*) FROM monthly_table
UNION ALL SELECT 'yearly', 2, count(*) FROM yearly_table
UNION ALL SELECT 'province', 2, count(*) FROM province_month_table
UNION ALL SELECT 'statistics', 2, count(*) FROM statistics_report
UNION ALL SELECT 'points', 2, count(*) FROM comfort_city_points
