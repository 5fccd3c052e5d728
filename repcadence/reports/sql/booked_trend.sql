WITH per_month AS (
    SELECT month_start_date, coalesce(sum(revenue_amt), 0)::DECIMAL(18, 2) AS booked_sales_dollars
    FROM calendar_months LEFT JOIN calendar_lines USING (month_start_date)
    WHERE EXISTS (FROM calendar_events)
    GROUP BY ALL
)
SELECT *, lag(booked_sales_dollars, 1, 0) OVER (ORDER BY month_start_date)
           AS booked_sales_dollars_prior_month,
       if(booked_sales_dollars_prior_month = 0, NULL, round(
           (booked_sales_dollars - booked_sales_dollars_prior_month)::DOUBLE
           / booked_sales_dollars_prior_month::DOUBLE * 100, 1
       )) AS pct_change_vs_prior_month
FROM per_month ORDER BY ALL
