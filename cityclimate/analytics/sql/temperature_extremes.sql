-- Each city's records, with the first date of each.
-- Uses: latest_city_day
SELECT
    city,
    max(temp_high) AS record_high,
    first(date ORDER BY temp_high DESC, date) FILTER (temp_high IS NOT NULL) AS high_date,
    min(temp_low) AS record_low,
    first(date ORDER BY temp_low, date) FILTER (temp_low IS NOT NULL) AS low_date,
    max(temp_high - temp_low) AS widest_range,
    first(date ORDER BY temp_high - temp_low DESC, date) FILTER (temp_high - temp_low IS NOT NULL) AS range_date
FROM latest_city_day
GROUP BY city
