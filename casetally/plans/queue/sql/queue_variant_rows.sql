-- Each listing in every variant that it belongs to.
-- uses: queue_listings, queue_variants
SELECT variant, l.* EXCLUDE (sheet)
FROM queue_listings l JOIN queue_variants v ON v.sheet = l.sheet
WHERE wanted IS NULL OR wanted = trim(if(l.sheet = 'Resolved Cases', category, queue), $space)
