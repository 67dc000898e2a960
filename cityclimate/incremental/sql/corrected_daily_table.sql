-- The daily table under all corrections to the city list and the coordinate sheet.
WITH deadline AS (SELECT TIMESTAMP 'infinity'),
     city_codes AS ${corrected_city_codes}, city_coords AS ${corrected_city_coords}
FROM ${daily_table}
