-- A low for every date of each city's record, with gaps of up to three days interpolated.
-- Uses: latest_city_day
WITH calendar AS (
    SELECT city, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM latest_city_day
    GROUP BY city
), lows AS (
    SELECT city, date, temp_low AS low FROM latest_city_day WHERE temp_low IS NOT NULL
)
SELECT
    calendar.city,
    calendar.date,
    CASE WHEN a.date = b.date THEN a.low
         WHEN b.date - a.date <= 4 THEN a.low + (b.low - a.low) * (calendar.date - a.date) / (b.date - a.date)
    END AS temp_low,
    CASE WHEN a.date = b.date THEN 'observed' WHEN b.date - a.date <= 4 THEN 'filled' ELSE 'missing' END AS source
FROM calendar
ASOF LEFT JOIN lows AS a ON a.city = calendar.city AND a.date <= calendar.date
ASOF LEFT JOIN lows AS b ON b.city = calendar.city AND b.date >= calendar.date
