-- For each observed city without a province, the place with one that is the fewest links away.
-- Uses: parse_observations, city_province_lookup, city_links
WITH RECURSIVE reached(city, province, source, hops) USING KEY (city) AS (
    SELECT city, province, city, 0 FROM city_province_lookup WHERE province IS NOT NULL
    UNION ALL
    SELECT neighbour, arg_min(province, source), min(source), min(hops) + 1
    FROM reached JOIN city_links USING (city)
    WHERE neighbour NOT IN (SELECT city FROM recurring.reached)
    GROUP BY neighbour
)
SELECT city, province AS suggested_province, source AS source_city, hops
FROM (SELECT DISTINCT city FROM parse_observations) LEFT JOIN reached USING (city)
WHERE hops IS DISTINCT FROM 0
