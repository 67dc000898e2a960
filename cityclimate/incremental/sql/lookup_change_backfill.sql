-- The monthly table under the corrected lookups, with the last of two rounds that affected each city.
WITH after_first AS (
    WITH deadline AS (SELECT TIMESTAMP '2025-05-01'),
         city_codes AS ${corrected_city_codes}, city_coords AS ${corrected_city_coords}
    FROM ${folder_whereabouts}
), at_start AS ${folder_whereabouts}
SELECT * FROM (
    WITH deadline AS (SELECT TIMESTAMP 'infinity'),
         city_codes AS ${corrected_city_codes}, city_coords AS ${corrected_city_coords},
    rounds AS (
        SELECT city, max(CASE WHEN at_end.whereabouts IS DISTINCT FROM after_first.whereabouts THEN 2
                              WHEN after_first.whereabouts IS DISTINCT FROM at_start.whereabouts THEN 1
                              ELSE 0 END) AS last_round
        FROM at_start JOIN after_first USING (city, city_raw) JOIN ${folder_whereabouts} AS at_end USING (city, city_raw)
        GROUP BY city
    )
    SELECT city, province, year_month, last_round, months.* EXCLUDE (id, city, province, year_month)
    FROM ${monthly_table} AS months JOIN rounds USING (city)
)
