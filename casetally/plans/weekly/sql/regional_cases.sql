-- The team's cases in the reported categories.
-- uses: enrich_cases_ignore_case, case_calendar
SELECT row_no, e.case_id, trim(gap, $space) AS gap, question, case_time, trim(site, $space) AS site,
    'Investigation' AS skill, e.requester, enriched_category AS category,
    trim(resolver, $space) AS resolver, advisor_comments, week_no,
    lower(trim(gap, $space)) IS NOT DISTINCT FROM 'invalid andon' AS is_invalid
FROM cases JOIN enrich_cases_ignore_case e USING (row_no) JOIN case_calendar USING (row_no)
WHERE lower(trim(resolver, $space))
        IN (SELECT lower(entry) FROM allow_lists WHERE list_name = 'team')
    AND enriched_category IN (SELECT entry FROM allow_lists WHERE list_name = 'case_category')
