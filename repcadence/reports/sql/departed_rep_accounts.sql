WITH accounts AS (
    SELECT rep_id, customer_id, termination_date,
           coalesce(sum(revenue_amt), 0)::DECIMAL(18, 2) AS dollars_before
    FROM lines JOIN dim_sales_rep USING (rep_id) SEMI JOIN calendar ON on_date = termination_date
    WHERE customer_id IS NOT NULL AND termination_date - booked_date BETWEEN 0 AND 89
    GROUP BY ALL
),
takers AS (
    SELECT a.*, l.rep_id AS taker, coalesce(sum(revenue_amt), 0) AS dollars
    FROM accounts a
    LEFT JOIN lines l ON l.customer_id = a.customer_id AND l.rep_id <> a.rep_id
                     AND booked_date > termination_date AND booked_date <= termination_date + 90
    GROUP BY ALL
)
SELECT rep_id, customer_id, dollars_before, sum(dollars)::DECIMAL(18, 2) AS dollars_after,
       first(taker ORDER BY dollars DESC, taker) AS successor_rep_id
FROM takers GROUP BY ALL
