WITH filled AS (
    SELECT 'dim_branch' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_branch
    UNION ALL BY NAME
    SELECT 'dim_sales_rep' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM dim_sales_rep
    UNION ALL BY NAME
    SELECT 'dim_customer_account' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM dim_customer_account
    UNION ALL BY NAME
    SELECT 'dim_project_type' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM dim_project_type
    UNION ALL BY NAME
    SELECT 'fact_quote_events' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fact_quote_events
    UNION ALL BY NAME
    SELECT 'fact_booked_sales_lines' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fact_booked_sales_lines
    UNION ALL BY NAME
    SELECT 'fact_rep_goals' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fact_rep_goals
)
SELECT table_name, column_name, row_count, row_count - present AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count))
    INTO NAME column_name VALUE present)
WHERE column_name NOT IN ('termination_date', 'accepted_date', 'entered_at')
