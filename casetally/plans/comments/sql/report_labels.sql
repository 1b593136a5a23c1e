-- The seven labels in report order; `entry` is the lower case of those that are tags.
SELECT label, line_no, if(label IN $tags, lower(label), NULL) AS entry
FROM unnest($tags || ['Blanks', 'Other comments']) WITH ORDINALITY AS t(label, line_no)
