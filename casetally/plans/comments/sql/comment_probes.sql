-- Each distinct comment, what the exact rules make of it, and the text left for similarity.
-- uses: report_labels
WITH tidied AS (
    SELECT comment, regexp_replace(coalesce(trim(comment, $space), ''), '#+', '#', 'g') AS tidy
    FROM (SELECT advisor_comments AS comment FROM cases
          UNION SELECT comment_text FROM comment_reviews)
), cut AS (
    SELECT *, list_distinct([
        piece FOR piece IN regexp_split_to_array(lower(tidy), '[' || $space || ']{2,}')
        IF starts_with(piece, '#')]) AS marked_pieces
    FROM tidied
)
SELECT comment, tidy,
    (SELECT arg_max(label, length(label)) FROM report_labels WHERE starts_with(lower(tidy), entry))
        AS by_prefix,
    (SELECT label FROM report_labels WHERE marked_pieces = [entry]) AS by_token,
    lower(if(
        contains(tidy, '#'),
        regexp_extract(tidy, '^#[\pL\pN_]+([' || $space || '][\pL\pN_]+)*'),
        '#' || tidy)) AS text
FROM cut
