WITH sides AS (
    SELECT month_start_date, home_branch_id AS home, operational_branch_id AS serving,
           unnest(list_distinct([home, serving])) AS branch_id, coalesce(revenue_amt, 0) AS dollars
    FROM calendar_lines WHERE home IS NOT NULL AND serving IS NOT NULL
)
SELECT branch_id, month_start_date,
       sum(if(home = serving, dollars, 0))::DECIMAL(18, 2) AS own_dollars,
       sum(if(serving <> branch_id, dollars, 0))::DECIMAL(18, 2) AS sent_dollars,
       sum(if(home <> branch_id, dollars, 0))::DECIMAL(18, 2) AS received_dollars,
       (received_dollars - sent_dollars)::DECIMAL(18, 2) AS net_received_dollars,
       count(DISTINCT if(home = branch_id, serving, home)) FILTER (home <> serving)
           AS partner_branches
FROM sides GROUP BY branch_id, month_start_date
