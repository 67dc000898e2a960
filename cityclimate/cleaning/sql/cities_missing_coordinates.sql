-- The cities with rows that found no coordinates.
-- Uses: located_observations
SELECT city, count(*) AS missing_rows FROM located_observations WHERE lon IS NULL GROUP BY city
