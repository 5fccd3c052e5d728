WITH in_periods AS (
    SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS grain,
           unnest([on_date, week_start_date, month_start_date, quarter_start_date]) AS period_start
    FROM calendar_daily
),
totals AS (
    SELECT grain, period_start, home_branch_id,
           sum(issued_quote_count)::BIGINT AS issued_quote_count,
           coalesce(sum(COLUMNS('^issued_quote_d')), 0)::DECIMAL(18, 2),
           sum(accepted_quote_count)::BIGINT AS accepted_quote_count,
           sum(booked_sales_count)::BIGINT AS booked_sales_count,
           coalesce(sum(COLUMNS('^booked_sales_d')), 0)::DECIMAL(18, 2)
    FROM in_periods GROUP BY ALL
)
SELECT *, if(issued_quote_count = 0, 0, accepted_quote_count / issued_quote_count) AS closed_rate,
       if(booked_sales_dollars = 0, 0,
           booked_sales_direct_margin::DOUBLE / booked_sales_dollars::DOUBLE)
           AS direct_margin_rate
FROM totals
