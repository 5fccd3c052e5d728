WITH active AS (
    SELECT *, NOT EXISTS (
        FROM calendar_events e WHERE e.rep_id = r.rep_id AND e.month_start_date = r.month_start_date
    ) AS idle
    FROM roster_months r SEMI JOIN outside_reps USING (rep_id)
    SEMI JOIN active_series USING (rep_id)
    WHERE NOT has_left AND fixed_tier IS DISTINCT FROM 'NA'
)
SELECT month_start_date, count(rep_id) AS active_reps, count(fixed_tier) AS new_hire_reps,
       count(*) FILTER (termination_date <= last_day(month_start_date)) AS leaving_reps,
       count(*) FILTER (idle) AS idle_reps
FROM calendar_months LEFT JOIN active USING (month_start_date)
GROUP BY ALL
