-- Each observed folder's province and list of positions.
-- Uses: located_observations
SELECT city, city_raw, list([province, lon::VARCHAR, lat::VARCHAR] ORDER BY sheet_row) AS whereabouts
FROM (SELECT DISTINCT city, city_raw, province, sheet_row, lon + 0 AS lon, lat + 0 AS lat FROM located_observations)
GROUP BY city, city_raw
