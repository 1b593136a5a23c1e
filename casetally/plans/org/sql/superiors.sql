-- Everybody with each person that following managers upward reaches, themselves included.
-- uses: reporting_lines
WITH RECURSIVE reached(person, superior) AS (
    SELECT person, person FROM reporting_lines
    UNION
    SELECT r.person, manager FROM reached r JOIN reporting_lines l ON l.person = superior
    WHERE manager IS NOT NULL
)
SELECT * FROM reached
