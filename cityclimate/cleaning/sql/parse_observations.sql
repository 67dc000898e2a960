-- Each raw row as typed values.
WITH cells AS (
    SELECT
        row_id,
        CASE WHEN city_raw LIKE '%市' THEN city_raw ELSE city_raw || '市' END AS suffixed,
        regexp_extract(date_raw, '(\d{4}-\d{2}-\d{2})[\t-\r\x{85}\pZ]+(.+)', ['day', 'name']) AS dated,
        regexp_replace(replace(high_raw, '°', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS high,
        regexp_replace(replace(low_raw, '°', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS low,
        regexp_extract(wind_raw, '^([东南西北]+)风(\d+)级', ['direction', 'force']) AS wind,
        regexp_extract(aqi_raw, '\d+') AS aqi_digits
    FROM weather_rows
)
SELECT
    row_id,
    regexp_replace(suffixed, '(县|地区)市$', '市') AS city,
    CASE WHEN dated.day >= '0001' THEN try_cast(dated.day AS DATE) END AS date,
    nullif(dated.name, '') AS weekday,
    CASE WHEN regexp_full_match(high, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(high AS DOUBLE))
         THEN try_cast(high AS DOUBLE) END AS temp_high,
    CASE WHEN regexp_full_match(low, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(low AS DOUBLE))
         THEN try_cast(low AS DOUBLE) END AS temp_low,
    nullif(wind.direction, '') AS wind_dir,
    try_cast(wind.force AS INTEGER) AS wind_force,
    try_cast(aqi_digits AS DOUBLE) AS aqi,
    CASE WHEN temp_low IS NULL THEN 'Unknown'
         WHEN temp_low < 18 THEN '较冷'
         WHEN temp_low > 25 THEN '较热'
         ELSE '舒适' END AS comfort
FROM cells
