-- The most similar login on the same case, for requesters who never resolved anything.
-- uses: unknown_requester_pairs AS pairs, similarities
SELECT id AS case_id, text AS requester, entry AS suggested_associate, score, n AS row_count
FROM pairs JOIN similarities USING (text, entry)
WHERE score >= 0.8
QUALIFY row_number() OVER (PARTITION BY id, text ORDER BY score DESC, entry) = 1
