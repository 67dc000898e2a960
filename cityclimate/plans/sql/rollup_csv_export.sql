-- The data lines of the monthly and the yearly export.
-- Uses: monthly_table, yearly_table
WITH rollups AS (
    SELECT 'monthly' AS table_name, * RENAME (year_month AS period) FROM monthly_table
    UNION ALL
    SELECT 'yearly', * REPLACE (year::VARCHAR AS year) FROM yearly_table
), cells AS (
    SELECT
        table_name,
        id,
        period,
        comfort_days,
        list_transform(
            [city, province],
            lambda name: if(regexp_matches(name, '[,"\r\n]'), '"' || replace(name, '"', '""') || '"', name)
        ).array_to_string(',') AS names,
        coalesce(replace(printf('%.2f', COLUMNS('^(lon|lat|aqi|temp_.*|wind_.*)$')), '-0.00', '0.00'), '') AS '\1'
    FROM rollups
)
SELECT
    table_name,
    id,
    concat_ws(',', id, names, period, lon, lat, comfort_days, aqi, *COLUMNS('^(temp|wind)_')) AS line
FROM cells
