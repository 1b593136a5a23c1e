-- The regional cases that an advisor found invalid.
-- uses: regional_cases
SELECT * EXCLUDE (is_invalid) FROM regional_cases WHERE is_invalid
