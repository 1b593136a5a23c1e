-- Each case's people, with a 1 under its label and under the total if it has an id.
-- uses: comment_labels
SELECT resolver, requester_supervisor, skip_manager,
    if(label = '#Review_needed', counts, 0) AS review_needed,
    if(label = '#Tool_not_used', counts, 0) AS tool_not_used,
    if(label = '#Tool_used_confirmation', counts, 0) AS tool_used_confirmation,
    if(label = '#Tool_used_incorrect_prompt', counts, 0) AS tool_used_incorrect_prompt,
    if(label = '#Tool_error', counts, 0) AS tool_error,
    if(label = 'Blanks', counts, 0) AS blanks,
    if(label = 'Other comments', counts, 0) AS other_comments,
    counts AS grand_total
FROM (SELECT *, (case_id IS NOT NULL)::INT AS counts FROM cases) JOIN comment_labels USING (row_no)
