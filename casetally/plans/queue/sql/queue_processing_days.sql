-- Mean days from creation to transfer per variant.
-- uses: queue_variant_rows
SELECT variant, count(row_no) AS row_count, count(transferred_at - created_at) AS dated_count,
    printf('%.2f', coalesce(avg(date_diff('second', created_at, transferred_at) / 86400), 0))
        ::DOUBLE AS avg_processing_days
FROM queue_variants LEFT JOIN queue_variant_rows USING (variant)
GROUP BY 1
