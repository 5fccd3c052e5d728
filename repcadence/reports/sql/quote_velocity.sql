WITH trailing_days AS (
    SELECT * FROM calendar WHERE on_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'
)
SELECT rep_id, branch_name, rep_name,
       count(t.on_date) FILTER (kind = 'issue') AS issued_quotes_last3months,
       (SELECT count_if(is_weekday)::INT FROM trailing_days) AS working_days_last3months,
       round(issued_quotes_last3months / (SELECT count_if(is_weekday) FROM trailing_days), 2)
           AS quotes_per_working_day_last3mo
FROM calendar_events e
JOIN outside_reps USING (rep_id)
JOIN dim_branch ON branch_id = e.home_branch_id
LEFT JOIN trailing_days t ON t.on_date = e.on_date
WHERE termination_date IS NULL OR termination_date >= DATE '2026-03-01'
GROUP BY rep_id, branch_name, rep_name
ORDER BY 6 DESC, rep_id, branch_name NULLS FIRST
