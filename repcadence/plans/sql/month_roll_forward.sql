SELECT * FROM monthly
QUALIFY month_start_date = DATE '2026-03-01' OR 0 = sum(
    if(month_start_date < DATE '2026-03-01',
       issued_quote_count + accepted_quote_count + booked_sales_count, 0)
) OVER (PARTITION BY rep_id, home_branch_id, operational_branch_id, project_type_id, customer_id)
