-- Time to close by the category group and label of the case as first raised.
-- uses: queue_listings, clean_cases, comment_labels, case_category_groups
SELECT category_group, label, count(*) AS value_count, avg(time_to_close) AS average,
    quantile_cont(time_to_close, 0.9) AS tp90
FROM queue_listings q
LEFT JOIN (SELECT case_id, min(row_no) AS first_row FROM clean_cases GROUP BY 1) c
    ON c.case_id = trim(q.case_id, $space)
LEFT JOIN comment_labels l ON l.row_no = first_row
LEFT JOIN case_category_groups g ON g.row_no = first_row
WHERE sheet = 'Resolved Cases' AND time_to_close IS NOT NULL
GROUP BY 1, 2
