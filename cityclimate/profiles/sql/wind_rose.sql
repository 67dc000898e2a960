-- Each city's days per exact direction, spaced around a circle by rank.
-- Uses: daily_table
WITH counts AS (
    SELECT city, wind_dir AS direction, count(*) AS days FROM daily_table WHERE wind_dir IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    (row_number() OVER (PARTITION BY city ORDER BY days DESC, direction))::INTEGER AS rank,
    2 * pi() * (rank - 1) / count(*) OVER (PARTITION BY city) AS angle
FROM counts
