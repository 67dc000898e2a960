-- The days with each sky condition per province and month.
-- Uses: provincial_days
WITH pieces AS (
    SELECT row_id, province, year_month, unnest(regexp_split_to_array(weather, '[~转]')) AS piece FROM provincial_days
), conditions AS (
    SELECT DISTINCT row_id, province, year_month,
           regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS condition
    FROM pieces
    WHERE condition != ''
), totals AS (
    SELECT province, year_month, count(DISTINCT row_id) AS described FROM conditions GROUP BY ALL
)
SELECT province, year_month, condition, count(*) AS city_days, count(*) / described AS share
FROM conditions JOIN totals USING (province, year_month)
GROUP BY province, year_month, condition, described
