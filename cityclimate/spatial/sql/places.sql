-- One position per city: its first sheet row that lies on the globe.
-- Uses: clean_coordinates
SELECT regexp_replace(if(city_raw LIKE '%市', city_raw, city_raw || '市'), '(县|地区)市$', '市') AS city, lon, lat
FROM clean_coordinates
WHERE city_raw != '' AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY city)
