-- The rows of the status sheets, with durations and dates parsed.
-- uses: parsed_numbers, parsed_times
SELECT sheet, row_no, case_id, queue, category,
    (SELECT parsed FROM parsed_numbers WHERE text = q.transfer_to_review) AS transfer_to_review,
    (SELECT parsed FROM parsed_numbers WHERE text = q.in_review) AS in_review,
    (SELECT parsed FROM parsed_numbers WHERE text = q.time_to_close) AS time_to_close,
    (SELECT parsed FROM parsed_times WHERE text = case_create_date) AS created_at,
    (SELECT parsed FROM parsed_times WHERE text = case_transfer_date) AS transferred_at
FROM review_queue q
WHERE sheet IN ('Unassigned Cases', 'Unresolved Cases', 'Resolved Cases')
