-- Every case with its first resolution by any spelling of the login. A match always decides.
WITH firsts AS (
    SELECT trim(case_id, $space) AS id, lower(trim(associate, $space)) AS login, row_no, category
    FROM resolutions
    QUALIFY row_number() OVER (PARTITION BY id, login ORDER BY row_no) = 1
)
SELECT c.row_no, trim(c.case_id, $space) AS case_id, trim(c.requester, $space) AS requester,
    f.row_no AS resolution_row_no,
    trim(if(f.row_no IS NULL, c.requester_skill, f.category), $space) AS enriched_category
FROM cases c
LEFT JOIN firsts f
    ON f.id IS NOT DISTINCT FROM trim(c.case_id, $space)
    AND f.login IS NOT DISTINCT FROM lower(trim(c.requester, $space))
