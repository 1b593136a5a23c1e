-- Each category's line through the 26 weeks from 2026-07-06, projected over the next four.
-- uses: enrich_cases_exact, case_calendar
WITH history AS (
    SELECT lower(trim(enriched_category, $space)) AS name,
        (week_start - DATE '2026-07-06') // 7 AS x
    FROM enrich_cases_exact JOIN case_calendar USING (row_no)
    WHERE name <> '' AND x BETWEEN 0 AND 25
), volumes AS (
    SELECT name, week, count(*) FILTER (x = week) AS y FROM history, range(26) t(week) GROUP BY 1, 2
), lines AS (
    SELECT name, regr_slope(y, week) AS slope, regr_intercept(y, week) AS intercept
    FROM volumes GROUP BY 1
)
SELECT name AS category, DATE '2026-07-06' + 7 * week::INT AS week_start, slope, intercept,
    greatest(intercept + slope * week, 0) AS forecast
FROM lines, range(26, 30) t(week)
