-- The next resolution on each case, and the hours until it.
-- uses: case_calendar, clean_cases, clean_resolutions
WITH nexts AS (
    SELECT c.row_no, case_time,
        first(r.row_no ORDER BY r.resolved_at, r.row_no) AS resolution_row_no
    FROM clean_cases c JOIN case_calendar USING (row_no)
    LEFT JOIN clean_resolutions r ON r.case_id = c.case_id AND r.resolved_at >= case_time
    GROUP BY 1, 2
)
SELECT n.*, r.associate, date_diff('microsecond', case_time, r.resolved_at) / 3600e6 AS lag_hours
FROM nexts n LEFT JOIN resolutions r ON r.row_no = n.resolution_row_no
