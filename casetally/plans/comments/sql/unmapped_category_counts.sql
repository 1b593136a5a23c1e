-- The cases of each category that the taxonomy does not list.
-- uses: enrich_cases_exact
SELECT lower(trim(enriched_category, $space)) AS text, count(*) AS case_count
FROM enrich_cases_exact
WHERE text <> '' AND text NOT IN (SELECT lower(trim(category, $space)) FROM category_groups)
GROUP BY 1
