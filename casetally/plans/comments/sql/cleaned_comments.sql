-- The enriched cases, with the label right after the comment and the category group last.
-- uses: comment_labels, case_category_groups
SELECT row_no, case_id, requester, requester_skill, requester_supervisor, skip_manager, resolver,
    gap, site, case_date, question, advisor_comments, label, category, received_at, cross_check,
    e.enriched_category, category_group
FROM enrich_cases_exact e
JOIN comment_labels USING (row_no)
JOIN case_category_groups USING (row_no)
