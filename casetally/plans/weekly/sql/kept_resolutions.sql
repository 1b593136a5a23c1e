-- The resolutions in a reported category that name a supervisor.
SELECT *
FROM (
    SELECT row_no, trim(COLUMNS(* EXCLUDE (row_no, resolved_at)), $space), resolved_at
    FROM resolutions
)
WHERE category IN (SELECT entry FROM allow_lists WHERE list_name = 'resolution_category')
    AND supervisor NOT IN ('', 'nan')
