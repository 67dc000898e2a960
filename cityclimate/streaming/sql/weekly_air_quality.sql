-- Air quality per province and week.
-- Uses: parse_observations, city_province_lookup
SELECT province, date_trunc('week', date)::DATE AS week_start, count(*) AS readings, avg(aqi) AS mean_aqi,
       max(aqi) AS peak_aqi, count(*) FILTER (aqi > 100) AS polluted_readings
FROM parse_observations JOIN city_province_lookup USING (city)
WHERE province IS NOT NULL AND date IS NOT NULL AND aqi IS NOT NULL
GROUP BY ALL
