WITH fact_ids AS (
    SELECT unnest(['rep_id', 'home_branch_id', 'operational_branch_id', 'project_type_id',
                   'customer_id']) AS id_column,
           unnest([rep_id, home_branch_id, operational_branch_id, project_type_id,
                   customer_id]) AS member_id,
           grain, booked_sales_dollars
    FROM (SELECT 'day' AS grain, * FROM calendar_daily
          UNION ALL BY NAME SELECT 'month' AS grain, * FROM monthly)
), listed(id_column, member_id, member_kind, member_name) AS (
    SELECT 'rep_id', rep_id, 'listed', rep_name FROM dim_sales_rep
    UNION SELECT 'home_branch_id', branch_id, 'listed', branch_name FROM dim_branch
    UNION SELECT 'operational_branch_id', branch_id, 'listed', branch_name FROM dim_branch
    UNION SELECT 'project_type_id', project_type_id, 'listed', project_type FROM dim_project_type
    UNION SELECT 'customer_id', customer_id, 'listed', customer_name FROM dim_customer_account
)
SELECT id_column, member_id,
       coalesce(member_kind, CASE WHEN member_id IS NULL THEN 'blank'
                                  WHEN id_column = 'rep_id' AND member_id = -3 THEN 'house'
                                  ELSE 'inferred' END) AS member_kind,
       member_name,
       count(*) FILTER (grain = 'day') AS daily_rows,
       count(*) FILTER (grain = 'month') AS monthly_rows,
       sum(if(grain = 'month', booked_sales_dollars, 0))::DECIMAL(18, 2) AS booked_sales_dollars
FROM listed FULL JOIN fact_ids USING (id_column, member_id)
GROUP BY ALL
