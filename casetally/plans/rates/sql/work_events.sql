-- Every resolution and every case, under the keys by which rates are reported.
-- uses: enrich_cases_exact, case_calendar
SELECT category, supervisor AS manager, associate AS person,
    date_trunc('week', resolved_at)::DATE AS week_start,
    1 AS resolve_count, 0 AS case_count, 0 AS invalid_case_count
FROM resolutions
UNION ALL
SELECT enriched_category, requester_supervisor, requester, week_start,
    0, 1, if(trim(gap, $space) = 'Invalid Andon', 1, 0)
FROM enrich_cases_exact JOIN case_calendar USING (row_no)
