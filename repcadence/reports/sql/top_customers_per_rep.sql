WITH accounts AS (
    SELECT rep_id, customer_id, sum(revenue_amt) AS dollars
    FROM lines SEMI JOIN outside_reps USING (rep_id)
    WHERE booked_date BETWEEN DATE '2025-03-01' AND DATE '2026-02-28' AND customer_id IS NOT NULL
    GROUP BY ALL HAVING dollars > 0
)
SELECT rep_id,
       row_number() OVER (PARTITION BY rep_id ORDER BY dollars DESC, customer_id)::INT
           AS customer_rank,
       customer_id, dollars::DECIMAL(18, 2) AS booked_sales_dollars,
       count(*) OVER (PARTITION BY rep_id) AS customer_count,
       dollars::DOUBLE / sum(dollars) OVER (PARTITION BY rep_id)::DOUBLE AS share
FROM accounts QUALIFY customer_rank <= 3
