SELECT COLUMNS('_id$|_date$|_count$|_dollars$|_margin$')
FROM monthly
WHERE home_branch_id IN (SELECT branch_id FROM access_grants WHERE login_name = 'analyst_01')
