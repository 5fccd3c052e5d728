WITH totals AS (
    SELECT home_branch_id, month_start_date, sum(booked_sales_dollars) AS booked,
           sum(booked_sales_dollars_prior_month) AS earlier,
           sum(booked_sales_dollars_last3months) AS last3
    FROM monthly GROUP BY ALL
)
SELECT home_branch_id, month_start_date, booked::DECIMAL(18, 2) AS booked_sales_dollars,
       earlier::DECIMAL(18, 2) AS booked_prior_month,
       (booked - earlier)::DOUBLE / nullif(earlier, 0)::DOUBLE AS vs_prior_month,
       last3::DECIMAL(18, 2) AS booked_last3months, last3::DOUBLE / 3 AS last3months_avg
FROM totals
