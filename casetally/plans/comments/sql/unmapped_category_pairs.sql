-- Every unmapped category, paired with every entry of the taxonomy.
-- uses: unmapped_category_counts
SELECT text, lower(trim(category, $space)) AS entry, g.*
FROM unmapped_category_counts, category_groups g
