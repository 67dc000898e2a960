-- Every region's mean comfortable days in every slot.
-- Uses: reporting_months
SELECT slot, region_no, province AS name, coalesce(round_even(avg(comfort_days * 10::DOUBLE), 0) / 10, 0) AS value
FROM (SELECT *, unnest(range(1, 13))::INTEGER AS slot FROM map_regions)
LEFT JOIN reporting_months USING (slot, province)
GROUP BY slot, region_no, province
