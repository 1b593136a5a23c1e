-- Weekly rates per category, with the case rate over four calendar weeks.
-- uses: category_week_counts AS counts, rated
SELECT *, (
    SELECT CASE
        WHEN sum(c.resolve_count) > 0
            THEN round_even(sum(c.case_count) / sum(c.resolve_count) * 10000, 0) / 10000
        WHEN sum(c.case_count) > 0 THEN 'infinity'::DOUBLE ELSE 0 END
    FROM counts c
    WHERE c.category = r.category AND c.week_start BETWEEN r.week_start - 21 AND r.week_start
) AS case_rate_4w
FROM rated r
