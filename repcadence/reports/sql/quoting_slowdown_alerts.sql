SELECT rep_id, week_start_date,
       count(*) FILTER (week_start_date - issued_date BETWEEN 1 AND 28) AS recent_quotes,
       count(*) FILTER (week_start_date - issued_date BETWEEN 29 AND 119) AS baseline_quotes,
       (recent_quotes / 4) / (baseline_quotes / 13) AS pace_ratio
FROM outside_reps JOIN quotes USING (rep_id), calendar_weeks
WHERE week_start_date BETWEEN DATE '2025-05-05' AND coalesce(termination_date, week_start_date)
GROUP BY rep_id, week_start_date
HAVING baseline_quotes >= 13 AND recent_quotes * 13 < baseline_quotes * 2
