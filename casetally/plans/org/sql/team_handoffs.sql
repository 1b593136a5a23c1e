-- Consecutive work on a case under two different supervisors.
-- uses: clean_resolutions
WITH steps AS (
    SELECT case_id, lag(supervisor) OVER in_time AS from_manager, supervisor AS to_manager,
        date_diff('microsecond', lag(resolved_at) OVER in_time, resolved_at) / 3600e6 AS gap
    FROM clean_resolutions
    WHERE case_id IS NOT NULL AND supervisor IS NOT NULL AND resolved_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY case_id ORDER BY resolved_at, row_no)
)
SELECT from_manager, to_manager, count(*) AS handoff_count, count(DISTINCT case_id) AS case_count,
    avg(gap) AS avg_gap_hours
FROM steps
WHERE from_manager <> to_manager
GROUP BY 1, 2
