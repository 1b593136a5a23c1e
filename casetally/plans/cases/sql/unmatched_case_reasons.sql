-- Why each case without a cross check has none.
-- uses: enrich_cases_exact
SELECT row_no, case_id, requester,
    CASE
        WHEN EXISTS (FROM first_resolutions f WHERE f.case_id IS NOT DISTINCT FROM c.case_id
                     AND f.associate IS NOT DISTINCT FROM c.requester) THEN 'null_category'
        WHEN coalesce(case_id, '') = '' OR coalesce(requester, '') = '' THEN 'missing_key'
        WHEN EXISTS (FROM first_resolutions f WHERE f.case_id = c.case_id
                     AND lower(f.associate) = lower(c.requester)) THEN 'letter_case'
        WHEN case_id IN (SELECT case_id FROM first_resolutions) THEN 'other_associate'
        WHEN ltrim(case_id, '0') IN (SELECT ltrim(case_id, '0') FROM first_resolutions)
            THEN 'leading_zeros'
        ELSE 'no_resolution'
    END AS reason
FROM enrich_cases_exact c
WHERE cross_check IS NULL
