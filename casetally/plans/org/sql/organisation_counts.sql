-- Headcount, resolutions, cases and invalid cases beneath each manager.
-- uses: superiors, work_events
SELECT m.manager, count(DISTINCT s.person) AS headcount,
    coalesce(sum(resolve_count), 0)::BIGINT AS resolve_count,
    coalesce(sum(case_count), 0)::BIGINT AS case_count,
    coalesce(sum(invalid_case_count), 0)::BIGINT AS invalid_case_count
FROM (SELECT DISTINCT manager FROM reporting_lines WHERE manager IS NOT NULL) m
LEFT JOIN superiors s ON superior = m.manager AND s.person <> m.manager
LEFT JOIN work_events w ON lower(trim(w.person, $space)) = s.person
GROUP BY 1
