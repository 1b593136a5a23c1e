-- Every case across the three exports: raised, worked on and listed for review.
-- uses: parsed_times, queue_listings
WITH raised AS (
    SELECT trim(case_id, $space) AS id, count(*) AS n, min(parsed) AS first_raised_at,
        count(*) FILTER (lower(trim(gap, $space)) = 'invalid andon') AS invalid
    FROM cases LEFT JOIN parsed_times ON text = case_date GROUP BY id
), worked AS (
    SELECT trim(case_id, $space) AS id, count(*) AS n, max(resolved_at) AS last_resolved_at,
        count(DISTINCT nullif(lower(trim(associate, $space)), '')) AS people,
        first(category ORDER BY row_no) AS category
    FROM resolutions GROUP BY id
), listed AS (
    SELECT trim(case_id, $space) AS id, count(*) AS n,
        arg_max(sheet, list_position(
            ['Unassigned Cases', 'Unresolved Cases', 'Resolved Cases'], sheet)) AS furthest,
        first(time_to_close ORDER BY row_no) FILTER (sheet = 'Resolved Cases') AS time_to_close
    FROM queue_listings GROUP BY id
)
SELECT id AS case_id, coalesce(raised.n, 0) AS raised_count, coalesce(invalid, 0) AS invalid_count,
    first_raised_at, coalesce(worked.n, 0) AS resolve_count, coalesce(people, 0) AS associate_count,
    category, last_resolved_at, coalesce(listed.n, 0) AS listing_count,
    coalesce(furthest, 'Absent') AS status, time_to_close
FROM raised FULL JOIN worked USING (id) FULL JOIN listed USING (id)
WHERE id <> '' AND NOT list_contains($markers, id)
