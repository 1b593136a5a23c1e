-- Labels by advisor.
-- uses: label_marks
SELECT resolver, sum(COLUMNS(* EXCLUDE (resolver, requester_supervisor, skip_manager)))::BIGINT,
    row_number() OVER (ORDER BY resolver) AS sort_no
FROM label_marks
WHERE resolver IS NOT NULL
GROUP BY resolver
