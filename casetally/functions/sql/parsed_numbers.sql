-- Every duration text that is a finite decimal number, with that number.
WITH texts AS (
    SELECT DISTINCT unnest([transfer_to_review, in_review, time_to_close]) AS text FROM review_queue
)
SELECT text, try_cast(trim(text, $space) AS DOUBLE) AS parsed
FROM texts
WHERE regexp_full_match(trim(text, $space), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(parsed)
