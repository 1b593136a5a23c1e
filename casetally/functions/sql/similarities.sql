-- The Ratcliff/Obershelp score of each (text, entry) in `pairs` whose lengths allow 0.7.
WITH RECURSIVE pieces(text, entry, a, b, matched) AS (
    SELECT DISTINCT text, entry, text, entry, 0::BIGINT
    FROM pairs
    WHERE 20 * least(length(text), length(entry)) >= 7 * (length(text) + length(entry))
    UNION ALL
    SELECT text, entry,
        if(is_left, left(a, instr(a, common) - 1), substr(a, instr(a, common) + length(common))),
        if(is_left, left(b, instr(b, common) - 1), substr(b, instr(b, common) + length(common))),
        if(is_left, length(common), 0)
    FROM (
        SELECT *, list_filter(
            flatten([[substr(a, i, n) FOR i IN range(1, length(a) - n + 2)]
                     FOR n IN range(least(length(a), length(b)), 0, -1)]),
            lambda part: contains(b, part))[1] AS common
        FROM pieces
    ), (VALUES (true), (false)) AS sides(is_left)
    WHERE common IS NOT NULL
)
SELECT text, entry, 2 * sum(matched)::DOUBLE / (length(text) + length(entry)) AS score
FROM pieces
GROUP BY text, entry
