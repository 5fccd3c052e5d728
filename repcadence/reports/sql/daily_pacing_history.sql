WITH per_day AS (SELECT rep_id, on_date, sum(revenue_amt) AS dollars
    FROM calendar_lines GROUP BY ALL),
running AS (
    SELECT *, count_if(is_weekday) OVER so_far AS elapsed,
           coalesce(sum(dollars) OVER so_far, 0) AS booked,
           count_if(is_weekday) OVER (PARTITION BY rep_id, month_start_date) AS in_month
    FROM roster_months JOIN calendar USING (month_start_date)
    LEFT JOIN per_day USING (rep_id, on_date)
    WHERE goal_amount > 0 AND NOT has_left
    WINDOW so_far AS (PARTITION BY rep_id, month_start_date ORDER BY on_date)
)
SELECT rep_id, on_date AS as_of_date, elapsed::INT AS elapsed_days,
       booked::DECIMAL(18, 2) AS booked_to_date,
       goal_amount::DOUBLE * elapsed / in_month AS paced_goal, booked::DOUBLE / paced_goal AS pace
FROM running WHERE is_weekday
