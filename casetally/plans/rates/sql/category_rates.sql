-- Rates per category as written.
-- uses: category_counts AS counts, rated
SELECT *, row_number() OVER (ORDER BY category) AS sort_no FROM rated
