-- The statistics report, one row per entry.
-- Uses: monthly_top_cities, yearly_top_cities, monthly_top_provinces
-- Uses: national_monthly_comfort, province_ranking, summary_kpis
SELECT 'monthly_top_cities' AS section, year_month AS period, rank AS position, city AS name, province,
       comfort_days::DOUBLE AS value
FROM monthly_top_cities
UNION ALL
SELECT 'yearly_top_cities', 'all', rank, city, province, comfort_days FROM yearly_top_cities
UNION ALL
SELECT 'monthly_province_rankings', year_month, rank, NULL, province, avg_comfort_days FROM monthly_top_provinces
UNION ALL
SELECT 'months', 'all', (row_number() OVER (ORDER BY year_month))::INTEGER, label, NULL, mean_comfort_days
FROM national_monthly_comfort
UNION ALL
SELECT 'provinces', 'all', (row_number() OVER (ORDER BY province))::INTEGER, NULL, province, mean_comfort_days
FROM province_ranking
UNION ALL
SELECT 'total_cities', 'all', 1, NULL, NULL, total_cities FROM summary_kpis
UNION ALL
SELECT 'avg_comfort_days', 'all', 1, NULL, NULL, avg_comfort_days FROM summary_kpis
UNION ALL
SELECT 'max_comfort_days', 'all', 1, NULL, NULL, max_comfort_days FROM summary_kpis
