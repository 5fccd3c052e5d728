WITH granted AS (
    SELECT * FROM (
        SELECT login_name, branch_id AS home_branch_id FROM access_grants
        UNION
        SELECT login_name, b.branch_id FROM access_grants JOIN unit_branches b USING (unit_id)
    ) WHERE login_name IS NOT NULL
),
seen AS (SELECT * FROM finished_monthly JOIN granted USING (home_branch_id)),
outside AS (SELECT * FROM seen SEMI JOIN outside_reps USING (rep_id)),
active AS (FROM outside WHERE month_start_date = DATE '2026-03-01' AND termination_repress = 0),
coached AS (
    SELECT rep_id, home_branch_id, budget_tier, row_number() OVER (
        PARTITION BY home_branch_id
        ORDER BY signals DESC, greatest(goal_amount - booked_sales_dollars, 0) DESC, rep_id
    ) AS priority
    FROM (
        SELECT *, len([
            tier FOR tier IN [budget_tier, three_month_booked_tier, twelve_month_booked_tier]
            IF tier = '2-High Focus'
        ]) AS signals
        FROM rep_tiers JOIN outside_reps USING (rep_id) WHERE month_start_date = DATE '2026-03-01'
    )
    WHERE signals > 0
)
SELECT login_name, report_name, month_start_date, rep_id, label, figure::DECIMAL(18, 2) AS figure
FROM (
    SELECT login_name, 'booked_trend' AS report_name, month_start_date,
           sum(booked_sales_dollars) AS figure
    FROM seen GROUP BY ALL
    UNION ALL BY NAME
    SELECT login_name, 'closed_rate_by_month' AS report_name, month_start_date,
           sum(accepted_quote_count)::BIGINT AS figure
    FROM outside GROUP BY ALL
    UNION ALL BY NAME
    SELECT login_name, 'margin_by_month' AS report_name, month_start_date,
           sum(booked_sales_direct_margin) AS figure
    FROM seen GROUP BY ALL
    UNION ALL BY NAME
    SELECT login_name, 'quote_velocity' AS report_name, rep_id, branch_name AS label,
           sum(issued_quote_count_last3months)::BIGINT AS figure
    FROM active JOIN dim_branch ON branch_id = home_branch_id GROUP BY ALL
    UNION ALL BY NAME
    SELECT login_name, 'tier_distribution' AS report_name, budget_tier AS label,
           count(DISTINCT rep_id) AS figure
    FROM active GROUP BY ALL
    UNION ALL BY NAME
    SELECT login_name, 'quote_mix' AS report_name, month_start_date, building_type AS label,
           sum(issued_quote_dollars) AS figure
    FROM seen JOIN dim_project_type USING (project_type_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT login_name, 'coaching_list' AS report_name, rep_id, budget_tier AS label,
           priority AS figure
    FROM coached JOIN granted USING (home_branch_id)
)
