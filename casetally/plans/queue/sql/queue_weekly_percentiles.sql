-- Mean, TP90 and TP99 by the week of creation, beside the TP90 of the week before.
-- uses: queue_durations
WITH weeks AS (
    SELECT variant, metric, date_trunc('week', created_at)::DATE AS week_start,
        count(*) AS value_count, avg(duration) AS average,
        quantile_cont(duration, 0.9) AS tp90, quantile_cont(duration, 0.99) AS tp99
    FROM queue_durations GROUP BY 1, 2, 3
)
SELECT w.*, p.tp90 AS previous_tp90
FROM weeks w
LEFT JOIN weeks p
    ON p.variant = w.variant AND p.metric = w.metric AND p.week_start = w.week_start - 7
