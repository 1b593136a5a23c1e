-- Resolutions, cases and invalid cases per manager.
-- uses: work_events
SELECT manager, sum(COLUMNS('_count'))::BIGINT
FROM work_events WHERE manager IS NOT NULL GROUP BY 1
