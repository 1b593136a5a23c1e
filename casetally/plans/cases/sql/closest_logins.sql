-- The most similar login in the company, for requesters who never resolved anything.
-- uses: unknown_requesters, company_login_pairs AS pairs, similarities
SELECT text AS requester, entry AS suggested_associate, score, n AS row_count
FROM unknown_requesters LEFT JOIN (FROM similarities WHERE score >= 0.8) USING (text)
QUALIFY row_number() OVER (PARTITION BY text ORDER BY score DESC, entry) = 1
