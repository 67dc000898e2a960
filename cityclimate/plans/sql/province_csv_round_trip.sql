-- The province table as CSV gives it back: an empty name has become null.
-- Uses: province_month_table
SELECT * REPLACE (nullif(province, '') AS province) FROM province_month_table
