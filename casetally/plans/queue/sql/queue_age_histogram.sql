-- Rows per variant and age group of ten, between the blank group and the total.
-- uses: queue_variant_rows
WITH aged AS (
    SELECT variant, row_no, if(in_review >= 0, floor(in_review / 10)::BIGINT * 10, NULL) AS low
    FROM queue_variants LEFT JOIN queue_variant_rows USING (variant)
), lines(variant, age_group, case_count, place) AS (
    SELECT variant, '<0 or (blank)', count(row_no) - count(low), -1 FROM aged GROUP BY variant
    UNION ALL
    SELECT variant, low || '-' || (low + 10), count(*), low
    FROM aged WHERE low IS NOT NULL GROUP BY variant, low
    UNION ALL
    SELECT variant, 'Grand Total', count(row_no), NULL FROM aged GROUP BY variant
)
SELECT * EXCLUDE (place),
    row_number() OVER (PARTITION BY variant ORDER BY place NULLS LAST) AS sort_no
FROM lines
