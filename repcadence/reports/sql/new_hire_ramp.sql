SELECT quarter_start_date AS hire_quarter,
       date_diff('month', c.month_start_date, a.month_start_date)::INT AS months_since_hire,
       count(*) AS rep_count, sum(issued)::BIGINT AS issued_quote_count,
       sum(booked)::DECIMAL(18, 2) AS booked_sales_dollars,
       sum(issued)::DOUBLE / count(*) AS quotes_per_rep,
       sum(booked)::DOUBLE / count(*) AS booked_per_rep
FROM outside_activity a JOIN calendar c ON on_date = hire_date
WHERE a.month_start_date >= c.month_start_date AND NOT has_left
GROUP BY ALL
