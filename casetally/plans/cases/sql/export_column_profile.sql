-- The dirt in each text column of the three exports.
WITH cells AS (
    SELECT 'cases' AS table_name, column_name, value FROM cases
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, received_at))))
    UNION ALL
    SELECT 'resolutions', column_name, value FROM resolutions
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, resolved_at))))
    UNION ALL
    SELECT 'review_queue', column_name, value FROM review_queue
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), text_columns AS (
    SELECT DISTINCT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('cases', 'resolutions', 'review_queue') AND data_type = 'VARCHAR'
)
SELECT table_name, column_name,
    count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count,
    count(*) FILTER (trim(value, $space) = '') AS blank_count,
    count(*) FILTER (trim(value, $space) NOT IN ('', value)) AS padded_count,
    count(*) FILTER (value IN $markers) AS marker_count,
    count(DISTINCT value) AS distinct_count,
    count(DISTINCT lower(trim(value, $space))) AS folded_count,
    max(length(value)) AS max_length
FROM text_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2
