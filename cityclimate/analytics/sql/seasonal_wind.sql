-- Each city's prevailing wind and quantiles of force per season.
-- Uses: latest_city_day
WITH winds AS (
    SELECT city, wind_dir, wind_force, ['winter', 'spring', 'summer', 'autumn'][month(date) % 12 // 3 + 1] AS season
    FROM latest_city_day
    WHERE wind_dir IS NOT NULL AND wind_force IS NOT NULL
)
SELECT
    city,
    season,
    count(*) AS days,
    first(wind_dir ORDER BY alike DESC, wind_dir) AS prevailing,
    max(alike) / count(*) AS prevailing_share,
    list(wind_force ORDER BY wind_force)[(count(*) + 1) // 2] AS median_force,
    list(wind_force ORDER BY wind_force)[(9 * count(*) + 9) // 10] AS p90_force,
    max(wind_force) AS max_force
FROM (SELECT *, count(*) OVER (PARTITION BY city, season, wind_dir) AS alike FROM winds)
GROUP BY city, season
