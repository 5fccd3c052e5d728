WITH texts(table_name, column_name, row_id, content, max_length) AS (
    SELECT 'dim_branch', 'branch_name', branch_id, branch_name, 100 FROM dim_branch
    UNION ALL SELECT 'dim_branch', 'region', branch_id, region, 50 FROM dim_branch
    UNION ALL SELECT 'dim_sales_rep', 'rep_name', rep_id, rep_name, 100 FROM dim_sales_rep
    UNION ALL SELECT 'dim_sales_rep', 'job_family_grouping', rep_id, job_family_grouping, 50
              FROM dim_sales_rep
    UNION ALL SELECT 'dim_customer_account', 'customer_name', customer_id, customer_name, 200
              FROM dim_customer_account
    UNION ALL SELECT 'dim_customer_account', 'customer_segment', customer_id, customer_segment, 50
              FROM dim_customer_account
    UNION ALL SELECT 'dim_project_type', 'project_type', project_type_id, project_type, 100
              FROM dim_project_type
    UNION ALL SELECT 'dim_project_type', 'building_type', project_type_id, building_type, 50
              FROM dim_project_type
)
SELECT table_name, column_name, row_id, length(content)::INT AS text_length, max_length
FROM texts WHERE length(content) > max_length
