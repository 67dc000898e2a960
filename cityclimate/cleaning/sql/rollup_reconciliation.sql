-- Per city, the way from raw rows to counted rows.
-- Uses: located_observations
SELECT
    city,
    count(DISTINCT city_raw) AS folders,
    count(DISTINCT row_id) AS raw_rows,
    count(*) - count(DISTINCT row_id) AS added_rows,
    count(*) FILTER (province IS NULL) AS no_province_rows,
    count(*) FILTER (province IS NOT NULL AND date IS NULL) AS no_date_rows,
    count(*) FILTER (province IS NOT NULL AND date IS NOT NULL) AS counted_rows
FROM located_observations
GROUP BY city
