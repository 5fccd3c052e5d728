WITH sides AS (
    SELECT * FROM quotes JOIN calendar ON on_date = accepted_date
    UNION ALL BY NAME
    SELECT * FROM calendar_lines
),
totals AS (
    SELECT rep_id, home_branch_id, month_start_date, count(quote_id) AS accepted_quote_count,
           coalesce(sum(quote_amount), 0)::DECIMAL(18, 2) AS accepted_dollars,
           count(order_line_id) AS booked_sales_count,
           coalesce(sum(revenue_amt), 0)::DECIMAL(18, 2) AS booked_sales_dollars
    FROM sides GROUP BY ALL
)
SELECT *, (booked_sales_dollars - accepted_dollars)::DECIMAL(18, 2) AS gap_dollars,
       sum(gap_dollars) OVER (PARTITION BY rep_id, home_branch_id ORDER BY month_start_date)
           ::DECIMAL(18, 2) AS running_gap_dollars,
       if(accepted_quote_count > 0, if(booked_sales_count > 0, 'both', 'quotes_only'),
           'bookings_only')
           AS match_status
FROM totals
