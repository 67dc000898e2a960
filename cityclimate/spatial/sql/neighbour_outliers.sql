-- The lows more than 8 degrees from the median of the neighbours' lows on the same date.
-- Uses: latest_city_day, nearest_cities
SELECT
    own.city,
    own.date,
    own.temp_low,
    count(other.temp_low)::INTEGER AS neighbours,
    list_sort(list(other.temp_low))[(neighbours + 1) // 2] / 2
        + list_sort(list(other.temp_low))[neighbours // 2 + 1] / 2 AS neighbour_median,
    own.temp_low - neighbour_median AS difference
FROM latest_city_day AS own
JOIN nearest_cities USING (city)
JOIN latest_city_day AS other ON other.city = neighbour AND other.date = own.date AND other.temp_low IS NOT NULL
GROUP BY own.city, own.date, own.temp_low
HAVING neighbours >= 2 AND abs(difference) > 8
