-- Every distinct comment text with its most similar tag, if that reaches 0.80.
-- uses: comment_tag_pairs AS pairs, similarities
SELECT text AS comment_text, row_count, if(score IS NULL, NULL, label) AS tag, score
FROM pairs LEFT JOIN (FROM similarities WHERE score >= 0.8) USING (text, entry)
QUALIFY row_number() OVER (PARTITION BY text ORDER BY score DESC NULLS LAST, line_no) = 1
