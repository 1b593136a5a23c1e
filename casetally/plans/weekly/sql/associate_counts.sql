-- Regional cases, invalid ones and kept resolutions per person on either side.
-- uses: regional_cases, kept_resolutions
WITH raised AS (
    SELECT requester, count(*) AS n, count(*) FILTER (is_invalid) AS invalid
    FROM regional_cases GROUP BY 1
), resolved AS (
    SELECT associate, count(*) AS n FROM kept_resolutions GROUP BY 1
)
SELECT coalesce(requester, associate) AS associate, coalesce(raised.n, 0) AS case_count,
    coalesce(invalid, 0) AS invalid_case_count, coalesce(resolved.n, 0) AS resolve_count,
    resolved.n IS NOT NULL AS on_scorecard
FROM raised FULL JOIN resolved ON requester IS NOT DISTINCT FROM associate
