WITH selections(selection, only_month) AS (
    VALUES ('month', DATE '2026-02-01'), ('part_month', DATE '2026-02-01'), ('two_months', NULL),
           ('edge', DATE '2025-01-01'), ('outside', NULL)
),
totals AS (
    SELECT selection, region,
           sum(booked_sales_dollars) FILTER (month_start_date = only_month) AS booked,
           sum(booked_sales_dollars_prior_month) FILTER (month_start_date = only_month) AS earlier,
           sum(booked_sales_dollars_last3months) FILTER (month_start_date = only_month) AS last3
    FROM monthly JOIN dim_project_type USING (project_type_id)
    LEFT JOIN dim_branch ON branch_id = home_branch_id, selections
    WHERE building_type = 'Tract/Production'
    GROUP BY ALL
)
SELECT selection, region, booked::DECIMAL(18, 2) AS booked_sales_dollars,
       earlier::DECIMAL(18, 2) AS booked_prior_month,
       (booked - earlier)::DOUBLE / nullif(earlier, 0)::DOUBLE AS vs_prior_month,
       last3::DECIMAL(18, 2) AS booked_last3months, last3::DOUBLE / 3 AS last3months_avg
FROM totals
