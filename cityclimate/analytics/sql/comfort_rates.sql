-- The percentages of comfortable and of clean days in the reporting period, per province and overall.
-- Uses: provincial_days
SELECT
    if(grouping(province) = 1, 'nation', 'province') AS level,
    coalesce(province, 'all') AS place,
    count(*) AS city_days,
    100 * avg((temp_low BETWEEN 18 AND 25)::INTEGER) AS temp_comfort_rate,
    100 * avg((aqi <= 100)::INTEGER) AS air_quality_rate
FROM provincial_days
WHERE year_month BETWEEN '2023-12' AND '2024-11'
GROUP BY ROLLUP (province)
HAVING count(*) > 0
