WITH cells AS (
    SELECT region, budget_tier, month_start_date, count(DISTINCT rep_id) AS rep_count,
           sum(booked_sales_dollars)::DECIMAL(18, 2) AS booked,
           sum(booked_sales_dollars_prior_month) AS earlier,
           sum(booked_sales_dollars_last3months)::DOUBLE AS last3,
           sum(booked_sales_direct_margin)::DOUBLE AS margin,
           sum(issued_quote_count)::DOUBLE AS issued,
           sum(accepted_quote_count)::DOUBLE AS accepted,
           sum(issued_quote_dollars)::DOUBLE AS quoted
    FROM finished_monthly SEMI JOIN outside_reps USING (rep_id)
    LEFT JOIN dim_branch ON branch_id = home_branch_id
    WHERE termination_repress = 0 AND year(month_start_date) = 2026
    GROUP BY ALL
),
weekdays AS (SELECT month_start_date, count(*) AS n FROM calendar WHERE is_weekday GROUP BY ALL)
SELECT region, budget_tier, month_start_date, rep_count, booked,
       (booked - earlier)::DOUBLE / nullif(earlier, 0)::DOUBLE AS booked_vs_prior_month,
       if(issued = 0, 0, accepted / issued) AS closed_rate,
       if(booked = 0, 0, margin / booked::DOUBLE) AS direct_margin_rate,
       issued / (rep_count * n) AS quotes_per_rep_per_day,
       quoted / nullif(issued, 0) AS average_quote,
       booked::DOUBLE / nullif(last3 / 3, 0) - 1 AS booked_vs_trailing_average
FROM cells JOIN weekdays USING (month_start_date)
