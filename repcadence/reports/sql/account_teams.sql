WITH RECURSIVE accounts AS (
    SELECT rep_id, customer_id, coalesce(sum(revenue_amt), 0) AS dollars
    FROM calendar_lines SEMI JOIN dim_sales_rep USING (rep_id) WHERE rep_id <> -3
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.rep_id, b.rep_id AS colleague
    FROM accounts a JOIN accounts b USING (customer_id)
),
reachable AS (
    SELECT rep_id, rep_id AS colleague FROM accounts
    UNION
    SELECT r.rep_id, l.colleague FROM reachable r JOIN links l ON l.rep_id = r.colleague
),
members AS (SELECT rep_id, min(colleague) AS team_id FROM reachable GROUP BY ALL)
SELECT rep_id, team_id, count(*) OVER team AS team_size,
       sum(sum(dollars)) OVER team::DECIMAL(18, 2) AS team_booked_dollars
FROM members JOIN accounts USING (rep_id)
GROUP BY rep_id, team_id
WINDOW team AS (PARTITION BY team_id)
