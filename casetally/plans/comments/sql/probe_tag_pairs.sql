-- Every text that similarity may decide, paired with every tag.
-- uses: comment_probes
SELECT text, entry FROM comment_probes, report_labels WHERE entry IS NOT NULL AND by_prefix IS NULL
