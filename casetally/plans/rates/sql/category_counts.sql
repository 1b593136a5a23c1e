-- Resolutions, cases and invalid cases per category.
-- uses: work_events
SELECT category, sum(COLUMNS('_count'))::BIGINT
FROM work_events WHERE category IS NOT NULL GROUP BY 1
