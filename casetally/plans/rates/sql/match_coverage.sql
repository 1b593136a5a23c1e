-- The counts that audit an enrichment run.
-- uses: work_events
SELECT (SELECT count(*) FROM cases) AS case_rows,
    (SELECT count(*) FROM resolutions) AS resolution_rows,
    (SELECT count(cross_check) FROM enrich_cases_exact) AS matched_rows,
    (SELECT count(*) FROM enrich_cases_exact WHERE cross_check IS NULL) AS fallback_rows,
    count(DISTINCT category) AS category_count,
    count(DISTINCT manager) AS manager_count
FROM work_events
