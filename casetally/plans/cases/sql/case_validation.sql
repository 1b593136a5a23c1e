-- Every case's defects, and the earlier row that it repeats.
-- uses: case_calendar, clean_cases
SELECT row_no, k.case_id IS NULL AS missing_case_id, k.requester IS NULL AS missing_requester,
    case_time IS NULL AS bad_date,
    NOT (missing_case_id OR missing_requester OR bad_date) AS accepted,
    nullif(min(row_no) OVER same_text, row_no) AS repeat_of
FROM cases c JOIN clean_cases k USING (row_no) JOIN case_calendar USING (row_no)
WINDOW same_text AS (
    PARTITION BY c.case_id, c.requester, requester_skill, requester_supervisor, c.skip_manager,
        resolver, gap, site, case_date, question, advisor_comments, category
)
