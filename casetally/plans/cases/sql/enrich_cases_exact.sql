-- Every case with the category of its first resolution by the same login, or else the skill.
-- uses: first_resolutions
SELECT c.* REPLACE (trim(c.case_id, $space) AS case_id, trim(c.requester, $space) AS requester),
    f.category AS cross_check,
    coalesce(f.category, c.requester_skill) AS enriched_category
FROM cases c
LEFT JOIN first_resolutions f
    ON f.case_id IS NOT DISTINCT FROM trim(c.case_id, $space)
    AND f.associate IS NOT DISTINCT FROM trim(c.requester, $space)
