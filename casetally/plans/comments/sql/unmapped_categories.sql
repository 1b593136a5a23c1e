-- The unmapped categories, each with the most similar entry if that reaches 0.80.
-- uses: unmapped_category_pairs AS pairs, similarities
SELECT text AS category, case_count, category AS suggested_category, group_name AS suggested_group,
    score
FROM unmapped_category_counts
LEFT JOIN (FROM pairs JOIN similarities USING (text, entry) WHERE score >= 0.8) USING (text)
QUALIFY row_number() OVER (PARTITION BY text ORDER BY score DESC, entry_no DESC) = 1
