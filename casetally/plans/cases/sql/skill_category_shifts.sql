-- The categories in which each skill's matched cases were resolved.
-- uses: enrich_cases_exact
WITH counts AS (
    SELECT nullif(lower(trim(requester_skill, $space)), '') AS skill,
        lower(trim(cross_check, $space)) AS category, count(*) AS case_count
    FROM enrich_cases_exact WHERE trim(cross_check, $space) <> '' GROUP BY 1, 2
)
SELECT *, case_count / sum(case_count) OVER (PARTITION BY skill) AS share,
    skill IS NOT DISTINCT FROM category AS is_same,
    rank() OVER (PARTITION BY skill ORDER BY case_count DESC) AS share_rank
FROM counts
