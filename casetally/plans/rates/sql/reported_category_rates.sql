-- Rates per category in the rate report, which takes null markers for nulls.
-- uses: cases_as_read AS cases, resolutions_as_read AS resolutions, category_rates
SELECT * FROM category_rates
