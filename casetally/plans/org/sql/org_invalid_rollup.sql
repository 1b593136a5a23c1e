-- Invalid rates at every level of the organisation.
-- uses: clean_cases
SELECT 3 - bit_count(grouping(skip_manager, manager, requester))::BIGINT AS depth,
    skip_manager, manager, requester, count(*) AS case_count,
    count(*) FILTER (is_invalid) AS invalid_case_count,
    invalid_case_count / greatest(case_count, 1) AS invalid_rate,
    count(DISTINCT case_id) AS distinct_cases
FROM clean_cases
GROUP BY ROLLUP (skip_manager, manager, requester)
