SELECT m.rep_id, m.home_branch_id, operational_branch_id, project_type_id, customer_id, rep_name,
       home.branch_name AS home_branch_name, serving.branch_name AS operational_branch_name,
       project_type, customer_name, COLUMNS('_count$|_dollars$|_margin$')
FROM monthly m
JOIN dim_project_type USING (project_type_id)
JOIN dim_branch home ON home.branch_id = m.home_branch_id
LEFT JOIN dim_branch serving ON serving.branch_id = operational_branch_id
LEFT JOIN dim_sales_rep r ON r.rep_id = m.rep_id
LEFT JOIN dim_customer_account USING (customer_id)
WHERE month_start_date = DATE '2026-02-01' AND home.region = 'Amber Coast'
  AND building_type = 'Tract/Production'
