-- The monthly table, with the last of four loads that touched each row.
-- Uses: monthly_table, located_observations
WITH arrivals AS (
    SELECT city, strftime(date, '%Y-%m') AS year_month, max(received_at) AS latest
    FROM located_observations
    GROUP BY ALL
)
SELECT
    city,
    province,
    year_month,
    CASE WHEN latest < '2024-07-01' THEN 1 WHEN latest < '2024-10-01' THEN 2 WHEN latest < '2025-01-01' THEN 3
         ELSE 4 END AS last_load,
    monthly_table.* EXCLUDE (id, city, province, year_month)
FROM monthly_table JOIN arrivals USING (city, year_month)
