-- Each city month's days, frequency and mean force for eight directions.
-- Uses: located_observations
SELECT
    city,
    province,
    strftime(date, '%Y-%m') AS year_month,
    direction,
    count(*) FILTER (contains(wind_dir, direction)) AS matches,
    round_even(matches::DOUBLE / count(*) * 100 * 100, 0) / 100 AS frequency,
    printf('%.2f', coalesce(avg(wind_force::DOUBLE) FILTER (contains(wind_dir, direction)), 0))::DOUBLE AS force
FROM located_observations, unnest(['东', '南', '西', '北', '东北', '东南', '西南', '西北']) AS compass(direction)
WHERE province IS NOT NULL AND date IS NOT NULL
GROUP BY city, province, year_month, direction
