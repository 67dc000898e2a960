-- The names that only the data or only the map has.
-- Uses: reporting_months
SELECT province, 'not_on_map' AS problem, count(DISTINCT city) AS cities
FROM reporting_months ANTI JOIN map_regions USING (province)
GROUP BY province
UNION ALL
SELECT province, 'no_data', 0 FROM map_regions ANTI JOIN reporting_months USING (province)
