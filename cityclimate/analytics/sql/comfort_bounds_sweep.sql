-- The comfort totals and the leading city under 25 pairs of bounds.
-- Uses: latest_city_day
WITH cities AS (
    SELECT lower_bound::INTEGER AS lower_bound, upper_bound::INTEGER AS upper_bound, city, count(city) AS days
    FROM (SELECT * FROM range(16, 21) AS lows(lower_bound), range(23, 28) AS highs(upper_bound))
    LEFT JOIN latest_city_day ON temp_low BETWEEN lower_bound AND upper_bound
    GROUP BY ALL
)
SELECT lower_bound, upper_bound, sum(days)::BIGINT AS comfort_days, count(city) AS cities,
       first(city ORDER BY days DESC, city) AS top_city, max(days) AS top_days
FROM cities
GROUP BY ALL
