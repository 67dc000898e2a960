-- Two places of which either is among the other's nearest, in both directions.
-- Uses: nearest_cities
SELECT city, neighbour FROM nearest_cities UNION SELECT neighbour, city FROM nearest_cities
