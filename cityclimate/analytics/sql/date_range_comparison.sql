-- Each city beside the other cities of its province, from 2024-04-15 to 2024-10-15.
-- Uses: provincial_days
WITH chosen AS (
    SELECT * FROM provincial_days WHERE date BETWEEN '2024-04-15' AND '2024-10-15'
), cities AS (
    SELECT city, province, count(*) AS days, count(*) FILTER (comfort = '舒适') AS comfort_days,
           avg(temp_low) AS mean_low, avg(aqi) AS mean_aqi
    FROM chosen
    GROUP BY ALL
)
SELECT
    *,
    (SELECT avg(temp_low) FROM chosen WHERE province = own.province AND city != own.city) AS peer_mean_low,
    (SELECT avg(aqi) FROM chosen WHERE province = own.province AND city != own.city) AS peer_mean_aqi,
    (rank() OVER (PARTITION BY province ORDER BY comfort_days DESC))::INTEGER AS province_rank
FROM cities AS own
