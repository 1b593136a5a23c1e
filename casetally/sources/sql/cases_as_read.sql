-- The cases as their CSV export reads: empty texts and null markers are null.
SELECT row_no, received_at,
    CASE WHEN COLUMNS(* EXCLUDE (row_no, received_at)) NOT IN list_append($markers, '')
        THEN COLUMNS(* EXCLUDE (row_no, received_at)) END
FROM cases
