-- The resolutions as their CSV export reads: empty texts and null markers are null.
SELECT row_no, resolved_at,
    CASE WHEN COLUMNS(* EXCLUDE (row_no, resolved_at)) NOT IN list_append($markers, '')
        THEN COLUMNS(* EXCLUDE (row_no, resolved_at)) END
FROM resolutions
