-- Every date text that has one of the two layouts, with its time if that exists.
WITH texts AS (
    SELECT case_date AS text FROM cases
    UNION SELECT case_create_date FROM review_queue
    UNION SELECT case_transfer_date FROM review_queue
), parts AS (
    SELECT text, unnest(regexp_extract(
        trim(text, $space),
        '^(?:(\d{4})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/(\d{4}))(?:[ T](\d\d?):(\d\d)(?::(\d\d))?)?\z',
        ['y1', 'm1', 'd1', 'm2', 'd2', 'y2', 'h', 'mi', 's']))
    FROM texts
)
SELECT text,
    try_cast(concat_ws('-', y1 || y2, m1 || m2, d1 || d2) AS DATE)
        + to_seconds(3600 * ('0' || h)::INT + 60 * ('0' || mi)::INT + ('0' || s)::INT) AS parsed
FROM parts
WHERE y1 || y2 > '0000' AND ('0' || h)::INT < 24 AND mi < '60' AND s < '60'
