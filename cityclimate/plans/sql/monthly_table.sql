-- One row per city, province and month.
-- Uses: located_observations, monthly_wind_stats
WITH months AS (
    SELECT
        city,
        province,
        strftime(date, '%Y-%m') AS year_month,
        printf('%.2f', first(lon ORDER BY row_id, sheet_row))::DOUBLE AS lon,
        printf('%.2f', first(lat ORDER BY row_id, sheet_row))::DOUBLE AS lat,
        count(*) FILTER (comfort = '舒适') AS comfort_days,
        printf('%.2f', avg(aqi))::DOUBLE AS aqi,
        round_even(max(temp_high) * 100, 0) / 100 AS temp_max,
        round_even(min(temp_low) * 100, 0) / 100 AS temp_min,
        round_even(
            (round(sum(temp_high), 9) / count(temp_high) + round(sum(temp_low), 9) / count(temp_low)) / 2 * 100, 0
        ) / 100 AS temp_mean
    FROM located_observations
    WHERE province IS NOT NULL AND date IS NOT NULL
    GROUP BY city, province, year_month
), winds AS (
    SELECT
        city,
        province,
        year_month,
        max(frequency) FILTER (direction = '东') AS wind_freq_e,
        max(force) FILTER (direction = '东') AS wind_force_e,
        max(frequency) FILTER (direction = '南') AS wind_freq_s,
        max(force) FILTER (direction = '南') AS wind_force_s,
        max(frequency) FILTER (direction = '西') AS wind_freq_w,
        max(force) FILTER (direction = '西') AS wind_force_w,
        max(frequency) FILTER (direction = '北') AS wind_freq_n,
        max(force) FILTER (direction = '北') AS wind_force_n,
        max(frequency) FILTER (direction = '东北') AS wind_freq_ne,
        max(force) FILTER (direction = '东北') AS wind_force_ne,
        max(frequency) FILTER (direction = '东南') AS wind_freq_se,
        max(force) FILTER (direction = '东南') AS wind_force_se,
        max(frequency) FILTER (direction = '西南') AS wind_freq_sw,
        max(force) FILTER (direction = '西南') AS wind_force_sw,
        max(frequency) FILTER (direction = '西北') AS wind_freq_nw,
        max(force) FILTER (direction = '西北') AS wind_force_nw
    FROM monthly_wind_stats
    GROUP BY city, province, year_month
)
SELECT row_number() OVER (ORDER BY city, province, year_month) - 1 AS id, *
FROM months JOIN winds USING (city, province, year_month)
