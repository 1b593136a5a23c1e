-- Each unknown requester with every login that has enough of its letters to score 0.8.
-- uses: unknown_requesters
SELECT text, entry
FROM unknown_requesters, (SELECT DISTINCT lower(trim(associate, $space)) AS entry FROM resolutions)
WHERE 5 * len(list_filter(split(text, ''), lambda letter: contains(entry, letter)))
    >= 2 * (length(text) + length(entry))
