-- Totals for cities, provinces and the nation, by month, year and all time.
-- Uses: provincial_days
WITH spread AS (
    SELECT *, unnest([year_month, year_month[:4], 'all']) AS period
    FROM (
        SELECT *, unnest(['city', 'province', 'nation']) AS level, unnest([city, province, 'all']) AS place
        FROM provincial_days
    )
)
SELECT level, place, period, count(DISTINCT city) AS cities, count(*) AS city_days,
       count(*) FILTER (comfort = '舒适') AS comfort_days,
       max(temp_high) AS temp_max, min(temp_low) AS temp_min, avg(aqi) AS mean_aqi
FROM spread
GROUP BY ALL
