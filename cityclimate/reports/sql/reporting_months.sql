-- The monthly rows of the reporting period, with their slot.
-- Uses: monthly_table
SELECT year_month[6:]::INTEGER AS slot, * FROM monthly_table WHERE year_month BETWEEN '2023-12' AND '2024-11'
