WITH counted AS (SELECT * FROM calendar_events SEMI JOIN outside_reps USING (rep_id))
SELECT month_start_date,
       count(*) FILTER (kind = 'issue') AS issued_quote_count,
       count(*) FILTER (kind = 'acceptance') AS accepted_quote_count,
       if(issued_quote_count = 0, NULL, round(accepted_quote_count / issued_quote_count * 100, 1))
           AS closed_rate_pct
FROM calendar_months LEFT JOIN counted USING (month_start_date)
WHERE EXISTS (FROM counted)
GROUP BY month_start_date ORDER BY ALL
