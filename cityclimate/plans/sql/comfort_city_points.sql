-- The comfortable cities of each slot, by name.
-- Uses: reporting_months
SELECT
    slot,
    (row_number() OVER (PARTITION BY slot ORDER BY city))::INTEGER AS position,
    city AS name,
    lon,
    lat,
    comfort_days::DOUBLE AS comfort_days
FROM reporting_months
WHERE comfort_days > 1
