-- The city months that differ between the table as of December 2024 and today's.
WITH old AS MATERIALIZED (
    WITH weather_rows AS (SELECT * FROM weather_rows WHERE received_at < '2024-12-01')
    SELECT * EXCLUDE (row_count) FROM ${current_months}
), new AS MATERIALIZED (
    SELECT * EXCLUDE (row_count) FROM ${current_months}
), compared AS (
    SELECT city, province, year_month, to_json(old) AS before, to_json(new) AS after,
           old.comfort_days AS old_comfort_days, new.comfort_days AS new_comfort_days
    FROM old FULL JOIN new USING (city, province, year_month)
)
SELECT
    city,
    province,
    year_month,
    CASE WHEN old_comfort_days IS NULL THEN 'added' WHEN new_comfort_days IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN array_to_string(list_filter(
        json_keys(after)[4:], lambda name: (before ->> name)::DOUBLE IS DISTINCT FROM (after ->> name)::DOUBLE
    ), ',') END AS changed_columns,
    old_comfort_days,
    new_comfort_days
FROM compared
WHERE change != 'changed' OR changed_columns != ''
