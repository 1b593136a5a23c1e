-- Each manager's three people with the most invalid cases, and the commonest label on those.
-- uses: clean_cases, comment_labels
WITH marked AS (
    SELECT *, count(*) FILTER (is_invalid) OVER (PARTITION BY manager, requester, label) AS uses
    FROM clean_cases JOIN comment_labels USING (row_no)
    WHERE manager IS NOT NULL AND requester IS NOT NULL
), people AS (
    SELECT manager, requester, count(*) FILTER (is_invalid) AS invalid_case_count,
        count(*) AS case_count, first(label ORDER BY uses DESC, label) AS top_label
    FROM marked GROUP BY 1, 2 HAVING invalid_case_count > 0
)
SELECT manager, row_number() OVER worst_first AS place, * EXCLUDE (manager)
FROM people
WINDOW worst_first AS (PARTITION BY manager ORDER BY invalid_case_count DESC, case_count, requester)
QUALIFY place <= 3
