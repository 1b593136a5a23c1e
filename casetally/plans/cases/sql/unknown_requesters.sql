-- The requesters who never resolved anything, with their numbers of cases.
SELECT lower(trim(requester, $space)) AS text, count(*) AS n
FROM cases
WHERE text <> '' AND text NOT IN (
    SELECT lower(trim(associate, $space)) FROM resolutions WHERE associate IS NOT NULL)
GROUP BY text
