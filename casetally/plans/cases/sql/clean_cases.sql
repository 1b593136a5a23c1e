-- The cases' ids and logins in their comparable form, null where missing, and their verdicts.
WITH present AS (
    SELECT row_no, received_at, gap,
        CASE WHEN trim(COLUMNS('case_id|requester|skip_manager'), $space)
                NOT IN list_append($markers, '')
            THEN trim(COLUMNS('case_id|requester|skip_manager'), $space) END
    FROM cases
)
SELECT row_no, received_at, case_id, lower(requester) AS requester,
    lower(requester_supervisor) AS manager, lower(skip_manager) AS skip_manager,
    lower(trim(gap, $space)) IS NOT DISTINCT FROM 'invalid andon' AS is_invalid
FROM present
