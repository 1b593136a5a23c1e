-- The hashtags that chains of single edits connect, named after the most used of them.
-- uses: unofficial_hashtags
WITH RECURSIVE patterns AS (
    SELECT hashtag, left(hashtag, place) || '?' || substr(hashtag, place + 1 + replaced) AS pattern
    FROM unofficial_hashtags, range(length(hashtag) + 1) p(place), range(2) r(replaced)
), neighbours AS (
    SELECT DISTINCT a.hashtag AS member, b.hashtag AS other
    FROM patterns a JOIN patterns b USING (pattern)
), related(hashtag, member) AS (
    SELECT hashtag, hashtag FROM unofficial_hashtags
    UNION
    SELECT hashtag, other FROM related JOIN neighbours USING (member)
)
SELECT h.hashtag, h.row_count, first(member ORDER BY m.row_count DESC, member) AS family,
    count(*) AS family_size, sum(m.row_count)::BIGINT AS family_uses
FROM unofficial_hashtags h JOIN related USING (hashtag)
JOIN unofficial_hashtags m ON m.hashtag = member
GROUP BY 1, 2
