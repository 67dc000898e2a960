-- The city list after the changes before the time that the enclosing statement names in "deadline".
WITH latest AS (
    SELECT * FROM city_code_changes
    WHERE city_name IS NOT NULL AND changed_at < (FROM deadline)
    QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT line_no, city_name, province_code FROM city_codes ANTI JOIN latest USING (city_name)
UNION ALL
SELECT change_id, city_name, province_code FROM latest
