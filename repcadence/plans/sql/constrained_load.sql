WITH branches AS (
    SELECT *, CASE WHEN branch_name IS NULL OR region IS NULL THEN 'null_required'
                   WHEN length(branch_name) > 100 OR length(region) > 50 THEN 'too_long' END
                       AS fault
    FROM dim_branch
),
customers AS (
    SELECT *, CASE WHEN customer_name IS NULL OR customer_segment IS NULL THEN 'null_required'
                   WHEN length(customer_name) > 200 OR length(customer_segment) > 50 THEN 'too_long'
              END AS fault
    FROM dim_customer_account
),
project_types AS (
    SELECT *, CASE WHEN project_type IS NULL OR building_type IS NULL THEN 'null_required'
                   WHEN length(project_type) > 100 OR length(building_type) > 50 THEN 'too_long'
              END AS fault
    FROM dim_project_type
),
reps AS (
    SELECT *, CASE WHEN rep_name || job_family_grouping || home_branch_id || hire_date IS NULL
                       THEN 'null_required'
                   WHEN length(rep_name) > 100 OR length(job_family_grouping) > 50 THEN 'too_long'
                   WHEN home_branch_id NOT IN (SELECT branch_id FROM branches WHERE fault IS NULL)
                       THEN 'no_parent' END AS fault
    FROM dim_sales_rep
),
sales AS (
    SELECT *, CASE WHEN rest || rep_id || home_branch_id || operational_branch_id
                            || project_type_id || customer_id IS NULL THEN 'null_required'
                   WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE fault IS NULL)
                     OR project_type_id NOT IN (
                         SELECT project_type_id FROM project_types WHERE fault IS NULL
                     ) THEN 'no_parent' END AS fault
    FROM (
        SELECT *, 'fact_quote_events' AS table_name, quote_id AS id, quote_amount AS amount,
               '' || issued_date || quote_amount || quote_direct_margin AS rest
        FROM fact_quote_events
        UNION ALL BY NAME
        SELECT *, 'fact_booked_sales_lines' AS table_name, order_line_id AS id,
               revenue_amt AS amount,
               '' || booked_date || revenue_amt || cost_amt || direct_margin_amt AS rest
        FROM fact_booked_sales_lines
    )
),
judged(table_name, id, fault, amount) AS (
    SELECT table_name, id::VARCHAR, fault, amount FROM sales
    UNION ALL SELECT 'dim_branch', branch_id, fault, 0 FROM branches
    UNION ALL SELECT 'dim_customer_account', customer_id, fault, 0 FROM customers
    UNION ALL SELECT 'dim_project_type', project_type_id, fault, 0 FROM project_types
    UNION ALL SELECT 'dim_sales_rep', rep_id, fault, 0 FROM reps
    UNION ALL
    SELECT 'fact_rep_goals', rep_id || ' ' || month_start_date,
           if(goal_amount IS NULL, 'null_required', NULL), goal_amount
    FROM fact_rep_goals
)
SELECT table_name, if(nth > 1, 'repeat', coalesce(fault, 'loaded')) AS outcome,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS dollars
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id) AS nth FROM judged)
GROUP BY ALL
