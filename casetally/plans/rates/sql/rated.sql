-- The rows of `counts` with their case rate and invalid rate, to four places.
SELECT *,
    CASE WHEN resolve_count > 0 THEN round_even(case_count / resolve_count * 10000, 0) / 10000
         WHEN case_count > 0 THEN 'infinity'::DOUBLE ELSE 0 END AS case_rate,
    CASE WHEN case_count > 0 THEN round_even(invalid_case_count / case_count * 10000, 0) / 10000
         ELSE 0 END AS invalid_rate
FROM counts
