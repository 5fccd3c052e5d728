WITH moved AS (
    SELECT series, m.month_start_date,
           date_diff('month', e.month_start_date, m.month_start_date) AS age,
           coalesce(entered_at >= TIMESTAMP '2026-03-16', false) AS is_new,
           if(is_new, coalesce(dollars, 0), 0) AS added
    FROM calendar_events e, calendar_months m
),
changed AS (
    SELECT series, month_start_date, if(bool_and(is_new), 'insert', 'update') AS merge_action
    FROM moved GROUP BY series, month_start_date
    HAVING bool_and(is_new) OR bool_or(is_new AND age = 0)
        OR sum(added) FILTER (age = 1) <> 0
        OR sum(added) FILTER (age BETWEEN 1 AND 3) <> 0
        OR sum(added) FILTER (age BETWEEN 1 AND 12) <> 0
)
SELECT COLUMNS('_id$'), month_start_date, merge_action, COLUMNS('^issued|^accepted|^booked|_flag$')
FROM (
    SELECT *, [rep_id, home_branch_id, operational_branch_id, project_type_id, customer_id]
        AS series
    FROM monthly
) JOIN changed USING (series, month_start_date)
