-- Comfort per slot and one-degree cell.
-- Uses: reporting_months
SELECT
    slot,
    floor(lon)::INTEGER AS cell_lon,
    floor(lat)::INTEGER AS cell_lat,
    count(*) AS cities,
    count(*) FILTER (comfort_days > 1) AS comfortable_cities,
    avg(comfort_days) AS mean_comfort_days,
    first(city ORDER BY comfort_days DESC, city) AS top_city
FROM reporting_months
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
GROUP BY ALL
