-- The non-numeric temperatures and impossible dates.
-- Uses: parse_observations
WITH cells AS (SELECT * FROM weather_rows JOIN parse_observations USING (row_id))
SELECT row_id, 'high_raw' AS column_name, high_raw AS raw_value, 'not_a_number' AS reason
FROM cells WHERE high_raw != '' AND temp_high IS NULL
UNION ALL
SELECT row_id, 'low_raw', low_raw, 'not_a_number' FROM cells WHERE low_raw != '' AND temp_low IS NULL
UNION ALL
SELECT row_id, 'date_raw', date_raw, 'impossible_date' FROM cells WHERE weekday IS NOT NULL AND date IS NULL
