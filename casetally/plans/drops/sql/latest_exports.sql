-- The newest file of each kind in every folder.
WITH kinds(kind, pattern) AS (
    VALUES ('cases', '(?s)case_data_.*\.csv'), ('resolutions', '(?s)resolution_data_.*\.csv'),
        ('queue', '(?s)review_queue_.*\.xlsx')
)
SELECT d.folder, kind, count(file_id) OVER (PARTITION BY d.folder, kind) AS candidates,
    file_id, file_name, modified_at
FROM (SELECT DISTINCT folder, kind, pattern FROM export_files, kinds) d
LEFT JOIN export_files f ON f.folder = d.folder AND regexp_full_match(file_name, pattern)
QUALIFY row_number() OVER (
    PARTITION BY d.folder, kind ORDER BY modified_at DESC, file_name, file_id) = 1
