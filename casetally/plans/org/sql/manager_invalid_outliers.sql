-- Each manager's invalid rate as a z-score against the overall rate.
-- uses: clean_cases
WITH managers AS (
    SELECT manager, count(*) AS n, count(*) FILTER (is_invalid) AS k
    FROM clean_cases WHERE manager IS NOT NULL GROUP BY 1
)
SELECT manager, n AS case_count, k AS invalid_case_count, k / n AS invalid_rate, p AS overall_rate,
    if(p IN (0, 1), 0, (k - n * p) / sqrt(n * p * (1 - p))) AS z_score,
    CASE WHEN z_score > 3 THEN 'high' WHEN z_score < -3 THEN 'low' ELSE 'usual' END AS verdict
FROM managers, (SELECT sum(k) / sum(n) AS p FROM managers)
