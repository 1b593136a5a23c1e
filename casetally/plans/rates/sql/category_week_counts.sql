-- Resolutions, cases and invalid cases per category and week.
-- uses: work_events
SELECT category, week_start, sum(COLUMNS('_count'))::BIGINT
FROM work_events WHERE category IS NOT NULL AND week_start IS NOT NULL GROUP BY 1, 2
