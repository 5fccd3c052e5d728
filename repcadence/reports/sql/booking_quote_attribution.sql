SELECT order_line_id, quote_id, (booked_date - accepted_date)::INT AS days_since_acceptance,
       revenue_amt
FROM lines l
LEFT JOIN quotes q
  ON q.rep_id = l.rep_id AND q.customer_id = l.customer_id AND q.project_type_id = l.project_type_id
 AND accepted_date <= booked_date AND accepted_date >= booked_date - 90
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY accepted_date DESC,
    quote_id DESC) = 1
