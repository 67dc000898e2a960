-- Each place's three nearest places, by brute force.
-- Uses: places
WITH distances AS (
    SELECT
        a.city,
        b.city AS neighbour,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))) AS distance_km
    FROM places AS a JOIN places AS b ON a.city != b.city
)
SELECT
    city,
    (row_number() OVER (PARTITION BY city ORDER BY round(distance_km * 1000), neighbour))::INTEGER AS rank,
    neighbour,
    distance_km
FROM distances
QUALIFY rank <= 3
