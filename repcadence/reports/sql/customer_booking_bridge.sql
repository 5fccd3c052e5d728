WITH accounts AS (
    SELECT rep_id, customer_id, q.quarter_start_date,
           coalesce(sum(revenue_amt) FILTER (l.quarter_start_date < q.quarter_start_date), 0)
               AS was,
           coalesce(sum(revenue_amt) FILTER (l.quarter_start_date = q.quarter_start_date), 0) AS now
    FROM (FROM calendar_lines SEMI JOIN outside_reps USING (rep_id)) l
    JOIN (SELECT DISTINCT quarter_start_date FROM calendar WHERE on_date >= DATE '2025-04-01') q
      ON date_diff('month', l.quarter_start_date, q.quarter_start_date) IN (0, 3)
    GROUP BY ALL
)
SELECT rep_id, quarter_start_date,
       sum(was)::DECIMAL(18, 2) AS prior_dollars,
       sum(if(was <= 0 AND now > 0, now - was, 0))::DECIMAL(18, 2) AS won_dollars,
       sum(if((was > 0) = (now > 0), greatest(now - was, 0), 0))::DECIMAL(18, 2) AS grown_dollars,
       sum(if((was > 0) = (now > 0), least(now - was, 0), 0))::DECIMAL(18, 2) AS shrunk_dollars,
       sum(if(was > 0 AND now <= 0, now - was, 0))::DECIMAL(18, 2) AS lost_dollars,
       sum(now)::DECIMAL(18, 2) AS booked_sales_dollars
FROM accounts
GROUP BY ALL
