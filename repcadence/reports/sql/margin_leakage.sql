WITH attributed AS (
    SELECT l.rep_id, month_start_date, revenue_amt, direct_margin_amt,
           quote_amount > 0 AND quote_direct_margin IS NOT NULL AND revenue_amt IS NOT NULL
               AND direct_margin_amt IS NOT NULL AS covered,
           (revenue_amt * 100)::HUGEINT * (quote_direct_margin * 100)::HUGEINT AS product,
           nullif(quote_amount * 100, 0)::HUGEINT AS quoted,
           sign(product) * (abs(product) // quoted + (2 * (abs(product) % quoted) >= quoted)::INT)
               AS estimated_cents
    FROM calendar_lines l SEMI JOIN outside_reps USING (rep_id)
    LEFT JOIN quotes q
      ON q.rep_id = l.rep_id AND q.customer_id = l.customer_id
     AND q.project_type_id = l.project_type_id AND booked_date - accepted_date BETWEEN 0 AND 90
    QUALIFY row_number() OVER (
        PARTITION BY order_line_id ORDER BY accepted_date DESC, quote_id DESC
    ) = 1
)
SELECT rep_id, month_start_date, count(*) AS line_count, count(*) FILTER (covered) AS covered_lines,
       sum(if(covered, revenue_amt, 0))::DECIMAL(18, 2) AS covered_dollars,
       (sum(if(covered, estimated_cents, 0))::BIGINT * 0.01)::DECIMAL(18, 2) AS estimated_margin,
       sum(if(covered, direct_margin_amt, 0))::DECIMAL(18, 2) AS realized_margin,
       (estimated_margin - realized_margin)::DECIMAL(18, 2) AS leakage_dollars
FROM attributed GROUP BY rep_id, month_start_date
