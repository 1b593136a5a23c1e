-- The rows above TP90: those with more smaller values than the percentile's whole rank.
-- uses: queue_durations
SELECT variant, metric, row_no, case_id, duration,
    rank() OVER rising - 1 > 99 * (count(*) OVER series - 1) // 100 AS above_tp99,
    rank() OVER falling AS slow_rank
FROM queue_durations
WINDOW series AS (PARTITION BY variant, metric),
    rising AS (PARTITION BY variant, metric ORDER BY duration),
    falling AS (PARTITION BY variant, metric ORDER BY duration DESC)
QUALIFY rank() OVER rising - 1 > 9 * (count(*) OVER series - 1) // 10
