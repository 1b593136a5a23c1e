-- Mean, TP90 and TP99 per variant and metric, to two places.
-- uses: queue_durations
SELECT variant, variant_no, metric,
    (SELECT count(*) FROM queue_variant_rows r WHERE r.variant = v.variant) AS row_count,
    count(duration) AS value_count,
    printf('%.2f', coalesce(avg(duration), 0))::DOUBLE AS average,
    printf('%.2f', coalesce(quantile_cont(duration, 0.9), 0))::DOUBLE AS tp90,
    printf('%.2f', coalesce(quantile_cont(duration, 0.99), 0))::DOUBLE AS tp99
FROM (
    SELECT *, unnest(['Transfer to Review', 'In Review', 'Time to Close']) AS metric
    FROM queue_variants
) v
LEFT JOIN queue_durations USING (variant, metric)
GROUP BY variant, variant_no, metric
