-- The resolutions' ids and logins in their comparable form, null where missing.
WITH present AS (
    SELECT row_no, resolved_at,
        CASE WHEN trim(COLUMNS('case_id|associate|supervisor'), $space)
                NOT IN list_append($markers, '')
            THEN trim(COLUMNS('case_id|associate|supervisor'), $space) END
    FROM resolutions
)
SELECT * REPLACE (lower(associate) AS associate, lower(supervisor) AS supervisor) FROM present
