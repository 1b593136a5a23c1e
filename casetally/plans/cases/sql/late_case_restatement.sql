-- Case counts per week and site, beside those of the rows received before 2026-12-21.
-- uses: case_calendar, clean_cases
WITH placed AS (
    SELECT week_start, trim(site, $space) AS site, is_invalid,
        coalesce(c.received_at < '2026-12-21', true) AS earlier
    FROM cases c JOIN clean_cases USING (row_no) JOIN case_calendar USING (row_no)
)
SELECT week_start, site, count(*) AS case_count,
    count(*) FILTER (is_invalid) AS invalid_case_count,
    count(*) FILTER (earlier) AS earlier_case_count,
    count(*) FILTER (earlier AND is_invalid) AS earlier_invalid_count,
    bool_or(bool_or(NOT earlier)) OVER (PARTITION BY week_start) AS week_rewritten
FROM placed
GROUP BY 1, 2
