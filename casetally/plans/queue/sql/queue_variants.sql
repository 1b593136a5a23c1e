-- The nine variants, each with the queue address or category that its rows must have.
SELECT sheet || suffix AS variant, (3 * sheet_no + tier_no)::BIGINT AS variant_no, sheet,
    if(sheet = 'Resolved Cases', category, address) AS wanted
FROM (VALUES (0, 'Unassigned Cases'), (1, 'Unresolved Cases'), (2, 'Resolved Cases'))
        AS sheets(sheet_no, sheet),
    (VALUES (1, '', NULL, NULL),
            (2, ' (HV)', 'queue-hv-review@example.com', 'HV Investigation Review - Regional'),
            (3, ' (LV)', 'queue-lv-review@example.com', 'LV Investigation Review - Regional'))
        AS tiers(tier_no, suffix, address, category)
