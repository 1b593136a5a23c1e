-- Labels by direct and by skip-level manager, each with a total row.
-- uses: label_marks
WITH levels(level) AS (VALUES ('By Manager'), ('By Skip Level')), marks AS (
    SELECT if(level = 'By Manager', requester_supervisor, skip_manager) AS manager,
        * EXCLUDE (resolver, requester_supervisor, skip_manager)
    FROM label_marks, levels WHERE manager IS NOT NULL
), lines AS (
    SELECT level, manager, false AS is_total, sum(COLUMNS(* EXCLUDE (level, manager)))::BIGINT
    FROM marks GROUP BY 1, 2
    UNION ALL
    SELECT level, 'Grand Total', true, coalesce(sum(COLUMNS(* EXCLUDE (level, manager))), 0)::BIGINT
    FROM (FROM levels LEFT JOIN marks USING (level)) GROUP BY 1
)
SELECT *, row_number() OVER (PARTITION BY level ORDER BY is_total, manager) AS sort_no FROM lines
