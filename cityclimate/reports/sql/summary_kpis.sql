-- The headline figures.
-- Uses: yearly_table
SELECT
    count(DISTINCT city) AS total_cities,
    round_even(avg(comfort_days * 10::DOUBLE), 0) / 10 AS avg_comfort_days,
    max(comfort_days) AS max_comfort_days
FROM yearly_table
