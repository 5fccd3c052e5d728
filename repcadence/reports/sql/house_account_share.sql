WITH owned AS (
    SELECT l.home_branch_id, month_start_date,
           CASE WHEN rep_id = -3 THEN 'house' WHEN has_left IS NULL THEN 'unknown'
                WHEN has_left THEN 'departed'
                WHEN job_family_grouping = 'Outside Sales' THEN 'outside'
                ELSE 'other' END AS owner_kind,
           count(*) AS line_count,
           coalesce(sum(revenue_amt), 0)::DECIMAL(18, 2) AS booked_sales_dollars
    FROM calendar_lines l LEFT JOIN roster_months USING (rep_id, month_start_date)
    GROUP BY ALL
)
SELECT *, booked_sales_dollars::DOUBLE / nullif(
    sum(booked_sales_dollars) OVER (PARTITION BY home_branch_id, month_start_date), 0
)::DOUBLE AS share
FROM owned
