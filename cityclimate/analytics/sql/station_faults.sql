-- Each city's runs of implausible, swapped or stuck temperatures.
-- Uses: latest_city_day
WITH labelled AS (
    SELECT
        city,
        date,
        CASE WHEN abs(temp_high) >= 60 OR abs(temp_low) >= 60 THEN 'implausible'
             WHEN temp_low > temp_high THEN 'swapped'
             WHEN temp_low <= temp_high THEN 'stuck' END AS fault,
        if(fault = 'stuck', [temp_high, temp_low], []) AS reading
    FROM latest_city_day
), marked AS (
    SELECT *, lag((date + 1, fault, reading)) OVER (PARTITION BY city ORDER BY date) AS continued FROM labelled
), numbered AS (
    SELECT *, count_if(continued IS DISTINCT FROM (date, fault, reading)) OVER (PARTITION BY city ORDER BY date) AS run
    FROM marked
)
SELECT city, fault, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days
FROM numbered
WHERE fault IS NOT NULL
GROUP BY city, fault, run
HAVING fault != 'stuck' OR count(*) >= 5
