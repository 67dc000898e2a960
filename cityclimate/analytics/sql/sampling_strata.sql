-- The rows of each province month that a sample may draw.
-- Uses: provincial_observations
SELECT province, year_month, list(row_id ORDER BY row_id) AS candidates FROM provincial_observations GROUP BY ALL
