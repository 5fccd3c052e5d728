WITH sales AS (
    SELECT *, 'fact_quote_events' AS table_name, quote_id AS row_id, issued_date AS on_date
    FROM quotes
    UNION ALL BY NAME
    SELECT *, 'fact_booked_sales_lines' AS table_name, order_line_id AS row_id,
           booked_date AS on_date
    FROM lines
),
checked AS (
    SELECT table_name, row_id,
           s.rep_id <> -3 AND r.rep_id IS NULL AS unknown_rep,
           s.home_branch_id IS DISTINCT FROM home.branch_id
               OR operational_branch_id IS DISTINCT FROM serving.branch_id AS unknown_branch,
           on_date < hire_date AS before_hire,
           on_date > termination_date AS after_termination,
           accepted_date < issued_date AS accepted_before_issue,
           direct_margin_amt + cost_amt <> revenue_amt AS margin_mismatch
    FROM sales s
    LEFT JOIN dim_sales_rep r ON r.rep_id = s.rep_id
    LEFT JOIN dim_branch home ON home.branch_id = s.home_branch_id
    LEFT JOIN dim_branch serving ON serving.branch_id = operational_branch_id
)
SELECT table_name, row_id, rule_name
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME rule_name VALUE broken)
WHERE broken
