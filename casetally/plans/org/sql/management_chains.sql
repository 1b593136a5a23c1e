-- Everybody's manager, skip manager and top manager.
-- uses: superiors
WITH tops AS (
    SELECT s.person, max(superior) FILTER (manager IS NULL) AS top_manager, count(*) - 1 AS steps
    FROM superiors s JOIN reporting_lines l ON l.person = superior
    GROUP BY 1
)
SELECT l.person, l.manager, above.manager AS skip_manager, top_manager,
    if(top_manager IS NULL, NULL, steps) AS depth, top_manager IS NULL AS in_loop
FROM reporting_lines l JOIN tops USING (person)
LEFT JOIN reporting_lines above ON above.person = l.manager
