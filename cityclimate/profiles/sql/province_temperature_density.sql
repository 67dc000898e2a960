-- Gaussian kernel densities of each province's highs and lows, with Scott's bandwidth, at 200 points.
-- Uses: daily_table
WITH readings AS (
    SELECT province, 'high' AS measure, temp_high AS value FROM daily_table WHERE temp_high IS NOT NULL
    UNION ALL
    SELECT province, 'low', temp_low FROM daily_table WHERE temp_low IS NOT NULL
), curves AS (
    SELECT province, measure, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
           min(value) AS lowest, max(value) AS highest
    FROM readings
    WHERE province IS NOT NULL
    GROUP BY province, measure
    HAVING lowest < highest
), grid AS (
    SELECT *, lowest - 3 * h + (highest - lowest + 6 * h) * point / 199 AS x FROM curves, range(200) AS points(point)
)
SELECT province, measure, point::INTEGER AS point, x,
       sum(copies * exp(-pow((x - value) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM grid JOIN (SELECT *, count(*) AS copies FROM readings GROUP BY ALL) USING (province, measure)
GROUP BY province, measure, point, x, n, h
