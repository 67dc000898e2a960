-- The province of each listed city; the last listing of a name and of a code wins.
WITH cities AS (
    SELECT
        city_name AS city,
        CASE WHEN regexp_full_match(province_code, '\d+') THEN '0' || ltrim(province_code, '0')
             ELSE province_code END AS code
    FROM city_codes
    WHERE city_name IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY city_name)
), provinces AS (
    SELECT
        CASE WHEN regexp_full_match(province_code, '\d+') THEN '0' || ltrim(province_code, '0')
             ELSE province_code END AS code,
        province_name AS province
    FROM province_codes
    QUALIFY line_no = max(line_no) OVER (PARTITION BY code)
)
SELECT city, province FROM cities LEFT JOIN provinces USING (code)
