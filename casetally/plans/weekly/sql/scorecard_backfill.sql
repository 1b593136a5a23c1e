-- The scorecard's counts for every ISO week.
-- uses: regional_cases, kept_resolutions
WITH resolved AS (
    SELECT date_trunc('week', resolved_at)::DATE AS week_start, associate,
        count(*) AS resolve_count, first(supervisor ORDER BY row_no) AS manager
    FROM kept_resolutions WHERE resolved_at IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, week(week_start) AS week_no, associate, count(row_no) AS case_count,
    resolve_count, count(*) FILTER (is_invalid) AS invalid_case_count, manager
FROM resolved
LEFT JOIN regional_cases
    ON requester IS NOT DISTINCT FROM associate AND date_trunc('week', case_time) = week_start
GROUP BY ALL
