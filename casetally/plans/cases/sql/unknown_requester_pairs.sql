-- Each requester who never resolved anything, paired with everybody who worked on their case.
WITH work AS (
    SELECT DISTINCT trim(case_id, $space) AS id, lower(trim(associate, $space)) AS entry
    FROM resolutions WHERE id <> '' AND entry <> ''
), raised AS (
    SELECT trim(case_id, $space) AS id, lower(trim(requester, $space)) AS text, count(*) AS n
    FROM cases WHERE id <> '' AND text <> '' GROUP BY ALL
)
SELECT * FROM raised JOIN work USING (id) WHERE text NOT IN (SELECT entry FROM work)
