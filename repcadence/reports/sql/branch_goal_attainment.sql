SELECT home_branch_id, month_start_date, count(*) AS reps_with_goal,
       count(*) FILTER (booked >= goal_amount) AS reps_at_goal,
       sum(goal_amount)::DECIMAL(18, 2) AS goal_dollars,
       sum(booked)::DECIMAL(18, 2) AS booked_sales_dollars,
       sum(booked)::DOUBLE / sum(goal_amount)::DOUBLE AS attainment
FROM roster_activity WHERE goal_amount > 0 AND NOT has_left
GROUP BY ALL
