-- Rates per manager as written.
-- uses: manager_counts AS counts, rated
SELECT *, row_number() OVER (ORDER BY manager) AS sort_no FROM rated
