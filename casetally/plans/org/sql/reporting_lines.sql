-- Everybody, with the supervisor on their first resolution.
-- uses: clean_resolutions
WITH named AS (FROM clean_resolutions WHERE associate IS NOT NULL AND supervisor IS NOT NULL)
SELECT person, (SELECT arg_min(supervisor, row_no) FROM named WHERE associate = person) AS manager
FROM (SELECT associate AS person FROM named UNION SELECT supervisor FROM named)
