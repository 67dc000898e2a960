-- The highs and lows more than three deviations from the 15 days on either side.
-- Uses: latest_city_day
WITH readings AS (
    SELECT city, date, 'high' AS measure, temp_high AS value FROM latest_city_day WHERE temp_high IS NOT NULL
    UNION ALL
    SELECT city, date, 'low', temp_low FROM latest_city_day WHERE temp_low IS NOT NULL
)
SELECT *, avg(value) OVER context AS expected, (value - expected) / stddev_samp(value) OVER context AS z
FROM readings
WINDOW context AS (
    PARTITION BY city, measure ORDER BY date
    RANGE BETWEEN INTERVAL 15 DAYS PRECEDING AND INTERVAL 15 DAYS FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY count(*) OVER context >= 10 AND min(value) OVER context < max(value) OVER context AND abs(z) > 3 + 1e-10
