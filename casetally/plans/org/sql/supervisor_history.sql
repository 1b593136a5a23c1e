-- Each associate's unbroken periods under one supervisor.
-- uses: clean_resolutions
WITH steps AS (
    SELECT *, supervisor IS DISTINCT FROM
        lag(supervisor) OVER (PARTITION BY associate ORDER BY resolved_at, row_no) AS changed
    FROM clean_resolutions
    WHERE associate IS NOT NULL AND supervisor IS NOT NULL AND resolved_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY associate ORDER BY resolved_at, row_no)
        AS period_no
    FROM steps
)
SELECT associate, period_no, supervisor, min(resolved_at) AS valid_from,
    lead(min(resolved_at)) OVER (PARTITION BY associate ORDER BY period_no) AS valid_to,
    count(*) AS resolution_count
FROM numbered
GROUP BY 1, 2, 3
