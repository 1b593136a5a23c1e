-- Rates of each manager's whole organisation.
-- uses: organisation_counts AS counts, rated
SELECT * FROM rated
