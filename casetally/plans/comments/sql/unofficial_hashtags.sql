-- The hashtags in unclassified comments that are not standard tags.
-- uses: comment_labels
WITH uses AS (
    SELECT DISTINCT row_no, nullif(lower(trim(resolver, $space)), '') AS advisor,
        lower(unnest(regexp_extract_all(advisor_comments, '#[\pL\pN_]+'))) AS hashtag
    FROM cases JOIN comment_labels USING (row_no)
    WHERE label = 'Other comments'
)
SELECT hashtag, count(*) AS row_count, count(DISTINCT advisor) AS resolver_count,
    min(row_no) AS first_row_no, rank() OVER (ORDER BY count(*) DESC) AS use_rank
FROM uses ANTI JOIN report_labels ON entry = hashtag
GROUP BY 1
