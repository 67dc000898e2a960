-- The comfortable cities of May, by name.
-- Uses: comfort_city_points
SELECT * FROM comfort_city_points WHERE slot = 5
