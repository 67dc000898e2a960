-- Temperature, air quality and comfort per province and season.
-- Uses: provincial_days
SELECT
    province,
    year(date + INTERVAL 1 MONTH)::INTEGER AS season_year,
    ['winter', 'spring', 'summer', 'autumn'][month(date) % 12 // 3 + 1] AS season,
    count(DISTINCT city) AS cities,
    count(*) AS city_days,
    avg(temp_high) AS mean_high,
    avg(temp_low) AS mean_low,
    avg(aqi) AS mean_aqi,
    count(*) FILTER (comfort = '舒适') / nullif(count(temp_low), 0) AS comfort_share
FROM provincial_days
GROUP BY ALL
