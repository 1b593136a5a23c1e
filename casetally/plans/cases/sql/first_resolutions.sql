-- The first row per trimmed case id and associate, with the pair's counts.
SELECT trim(case_id, $space) AS case_id, trim(associate, $space) AS associate,
    min(row_no) AS row_no,
    first(supervisor ORDER BY row_no) AS supervisor,
    first(category ORDER BY row_no) AS category,
    first(resolved_at ORDER BY row_no) AS resolved_at,
    count(*) AS resolution_count,
    count(DISTINCT category) AS category_count
FROM resolutions
GROUP BY 1, 2
