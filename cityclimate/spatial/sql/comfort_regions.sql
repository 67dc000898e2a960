-- Each month's connected sets of comfortable places, by transitive closure.
-- Uses: monthly_table, places, city_links
WITH RECURSIVE members AS (
    SELECT year_month, city FROM monthly_table SEMI JOIN places USING (city) WHERE comfort_days > 1
), reach(year_month, city, origin) AS (
    SELECT year_month, city, city FROM members
    UNION
    SELECT members.year_month, members.city, origin
    FROM reach
    JOIN city_links USING (city)
    JOIN members ON members.city = neighbour AND members.year_month = reach.year_month
    WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY year_month, region) AS region_cities
FROM (SELECT year_month, city, min(origin) AS region FROM reach GROUP BY ALL)
