WITH period_days AS (
    SELECT *, unnest(['month', 'quarter']) AS grain,
           unnest([month_start_date, quarter_start_date]) AS period_start
    FROM calendar
),
branches AS (
    SELECT home_branch_id, count(DISTINCT [rep_id]) AS rep_count FROM active_series GROUP BY ALL
)
SELECT b.home_branch_id, grain, period_start, count(quote_id) AS issued_quote_count, rep_count,
       count(DISTINCT on_date) FILTER (is_weekday)::INT AS working_days,
       issued_quote_count / (rep_count * working_days) AS quotes_per_rep_per_day
FROM branches b
JOIN period_days ON true
LEFT JOIN quotes q ON issued_date = on_date
    AND q.home_branch_id IS NOT DISTINCT FROM b.home_branch_id
GROUP BY b.home_branch_id, grain, period_start, rep_count
