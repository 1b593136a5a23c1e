-- What each site's pack must hold.
-- uses: regional_cases
SELECT coalesce(nullif(lower(site), ''), 'unknown') AS pack, count(*) AS row_count,
    count(*) FILTER (is_invalid) AS invalid_count,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    coalesce(sum(length(question)), 0)::BIGINT AS question_chars,
    coalesce(sum(length(advisor_comments)), 0)::BIGINT AS comment_chars
FROM regional_cases
GROUP BY 1
