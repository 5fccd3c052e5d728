SELECT COLUMNS('_id$'), month_start_date, booked_sales_dollars, termination_repress,
       COLUMNS('_tier$')
FROM finished_monthly
