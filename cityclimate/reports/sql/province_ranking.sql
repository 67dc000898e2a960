-- The provinces by the mean of their monthly means, lowest first.
-- Uses: province_month_table
WITH means AS (
    SELECT
        province,
        list_reduce(list(avg_comfort_days ORDER BY year_month), lambda total, mean: total + mean) / count(*) AS mean
    FROM province_month_table
    GROUP BY province
), rounded AS (
    SELECT province, round_even(mean * 10, 0) / 10 AS mean_comfort_days FROM means
)
SELECT (row_number() OVER (ORDER BY mean_comfort_days, province))::INTEGER AS position, * FROM rounded
