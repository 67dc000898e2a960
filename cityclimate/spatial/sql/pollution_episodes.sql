-- The connected sets of polluted city days, by transitive closure.
-- Uses: latest_city_day, city_links
WITH RECURSIVE polluted AS (
    SELECT row_id, city, date, aqi FROM latest_city_day WHERE aqi > 150
), steps AS (
    SELECT a.row_id, b.row_id AS other
    FROM polluted AS a JOIN polluted AS b ON a.city = b.city AND abs(a.date - b.date) = 1
    UNION ALL
    SELECT a.row_id, b.row_id
    FROM polluted AS a JOIN city_links USING (city) JOIN polluted AS b ON b.city = neighbour AND b.date = a.date
), reach(row_id, origin) AS (
    SELECT row_id, row_id FROM polluted
    UNION
    SELECT other, origin FROM reach JOIN steps USING (row_id) WHERE origin < other
)
SELECT min(date) AS start_date, first(city ORDER BY date, city) AS first_city, max(date) AS end_date,
       count(DISTINCT city) AS cities, count(*) AS city_days, max(aqi) AS peak_aqi
FROM polluted JOIN (SELECT row_id, min(origin) AS episode FROM reach GROUP BY ALL) USING (row_id)
GROUP BY episode
