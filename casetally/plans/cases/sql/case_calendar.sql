-- Every case's time and ISO week.
-- uses: parsed_times
SELECT row_no, parsed AS case_time, isoyear(parsed) AS iso_year, week(parsed) AS week_no,
    date_trunc('week', parsed)::DATE AS week_start,
    week(parsed - INTERVAL 7 DAY) AS previous_week_no
FROM cases LEFT JOIN parsed_times ON text = case_date
