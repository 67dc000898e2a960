-- The dashboard's payloads, one row per entry.
-- Uses: province_map, comfort_city_points, statistics_report
SELECT 'province_data' AS section, slot,
       (row_number() OVER (PARTITION BY slot ORDER BY region_no))::INTEGER AS position,
       name, NULL::VARCHAR AS province, NULL::DOUBLE AS lon, NULL::DOUBLE AS lat, value
FROM province_map
UNION ALL
SELECT 'comfort_cities', slot, position, name, NULL, lon, lat, comfort_days FROM comfort_city_points
UNION ALL
SELECT replace(section, 'yearly_top_cities', 'top_comfort_cities'), 0, position, name, province, NULL, NULL, value
FROM statistics_report
WHERE period = 'all'
