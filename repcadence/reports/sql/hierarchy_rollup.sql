WITH placed AS (
    SELECT *, unnest(['branch', 'region', 'company']) AS org_level
    FROM calendar_daily LEFT JOIN dim_branch ON branch_id = home_branch_id
)
SELECT org_level, if(org_level = 'company', NULL, region) AS region,
       if(org_level = 'branch', home_branch_id, NULL) AS home_branch_id, month_start_date,
       sum(issued_quote_count)::BIGINT AS issued_quote_count,
       coalesce(sum(COLUMNS('^issued_quote_d')), 0)::DECIMAL(18, 2),
       sum(accepted_quote_count)::BIGINT AS accepted_quote_count,
       sum(booked_sales_count)::BIGINT AS booked_sales_count,
       coalesce(sum(COLUMNS('^booked_sales_d')), 0)::DECIMAL(18, 2)
FROM placed GROUP BY ALL
