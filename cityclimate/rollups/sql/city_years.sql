-- The yearly figures of each city per calendar year and, under a null year, over all its months.
-- Uses: monthly_table
WITH hundredths AS (
    SELECT
        city, province, year_month, year_month[:4]::INTEGER AS year, lon, lat, comfort_days, temp_max, temp_min,
        round(COLUMNS('^(aqi|temp_mean|wind_.*)$') * 100) AS '\1'
    FROM monthly_table
)
SELECT
    city,
    province,
    year,
    count(*)::INTEGER AS months,
    first(lon ORDER BY year_month) AS lon,
    first(lat ORDER BY year_month) AS lat,
    sum(comfort_days)::BIGINT AS comfort_days,
    round_even(avg(aqi), 0) / 100 AS aqi,
    max(temp_max) AS temp_max,
    min(temp_min) AS temp_min,
    round_even(avg(temp_mean), 0) / 100 AS temp_mean,
    round_even(avg(wind_freq_e), 0) / 100 AS wind_freq_e,
    round_even(sum(wind_force_e * wind_freq_e) / greatest(sum(wind_freq_e), 1), 0) / 100 AS wind_force_e,
    round_even(avg(wind_freq_s), 0) / 100 AS wind_freq_s,
    round_even(sum(wind_force_s * wind_freq_s) / greatest(sum(wind_freq_s), 1), 0) / 100 AS wind_force_s,
    round_even(avg(wind_freq_w), 0) / 100 AS wind_freq_w,
    round_even(sum(wind_force_w * wind_freq_w) / greatest(sum(wind_freq_w), 1), 0) / 100 AS wind_force_w,
    round_even(avg(wind_freq_n), 0) / 100 AS wind_freq_n,
    round_even(sum(wind_force_n * wind_freq_n) / greatest(sum(wind_freq_n), 1), 0) / 100 AS wind_force_n,
    round_even(avg(wind_freq_ne), 0) / 100 AS wind_freq_ne,
    round_even(sum(wind_force_ne * wind_freq_ne) / greatest(sum(wind_freq_ne), 1), 0) / 100 AS wind_force_ne,
    round_even(avg(wind_freq_se), 0) / 100 AS wind_freq_se,
    round_even(sum(wind_force_se * wind_freq_se) / greatest(sum(wind_freq_se), 1), 0) / 100 AS wind_force_se,
    round_even(avg(wind_freq_sw), 0) / 100 AS wind_freq_sw,
    round_even(sum(wind_force_sw * wind_freq_sw) / greatest(sum(wind_freq_sw), 1), 0) / 100 AS wind_force_sw,
    round_even(avg(wind_freq_nw), 0) / 100 AS wind_freq_nw,
    round_even(sum(wind_force_nw * wind_freq_nw) / greatest(sum(wind_freq_nw), 1), 0) / 100 AS wind_force_nw
FROM hundredths
GROUP BY city, province, ROLLUP (year)
