-- Each city's rows and mean temperatures.
-- Uses: daily_table
SELECT
    city,
    count(*) AS records,
    printf('%.1f', round(sum(temp_high), 9) / count(temp_high))::DOUBLE AS mean_high,
    printf('%.1f', round(sum(temp_low), 9) / count(temp_low))::DOUBLE AS mean_low
FROM daily_table
GROUP BY city
