-- The parent group of every case's enriched category.
-- uses: enrich_cases_exact
SELECT row_no, enriched_category, coalesce((
    SELECT arg_max(group_name, entry_no) FROM category_groups g
    WHERE lower(trim(g.category, $space)) = nullif(lower(trim(enriched_category, $space)), '')
), 'Unmapped') AS category_group
FROM enrich_cases_exact
