-- All cities by their comfortable and clean days in the reporting period.
-- Uses: provincial_days
WITH cities AS (
    SELECT city, province, count(*) AS rated_days, count(*) FILTER (comfort = '舒适' AND aqi <= 100) AS livable_days
    FROM provincial_days
    WHERE date BETWEEN '2023-12-01' AND '2024-11-30' AND temp_low IS NOT NULL AND aqi IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (ORDER BY livable_days DESC, city) AS national_rank,
    row_number() OVER (PARTITION BY province ORDER BY livable_days DESC, city) AS province_rank
FROM cities
