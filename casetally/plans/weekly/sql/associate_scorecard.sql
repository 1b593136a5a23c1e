-- The weekly review's scorecard as of 2027-01-07.
-- uses: cases_as_read AS cases, resolutions_as_read AS resolutions, associate_counts
SELECT week(DATE '2027-01-07' - 7) AS week_no, associate, case_count, resolve_count,
    (SELECT first(supervisor ORDER BY row_no) FROM kept_resolutions k
     WHERE k.associate IS NOT DISTINCT FROM a.associate) AS manager,
    '' AS skip_manager, 'Investigation-Regional' AS category,
    'Investigation-Regional' AS current_skill, 'Production' AS role, '' AS tenure,
    invalid_case_count,
    (SELECT first(trim(site, $space) ORDER BY row_no) FROM cases
     WHERE lower(trim(requester, $space)) IS NOT DISTINCT FROM lower(a.associate)) AS site
FROM associate_counts a
WHERE on_scorecard
