WITH events_after AS (
    SELECT *, 'issue' AS kind, issued_date AS activity_date,
           quote_amount AS dollars, quote_direct_margin AS margin
    FROM merged_quotes
    UNION ALL BY NAME
    SELECT *, 'acceptance' AS kind, accepted_date AS activity_date
    FROM merged_quotes WHERE accepted_date IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM events WHERE kind = 'booking'
),
rows_after AS (
    SELECT rep_id, home_branch_id, operational_branch_id, project_type_id, customer_id,
           activity_date,
           count_if(kind = 'issue')::INT AS issued_quote_count,
           sum(if(kind = 'issue', dollars, 0))::DECIMAL(14, 2) AS issued_quote_dollars,
           sum(if(kind = 'issue', margin, 0))::DECIMAL(14, 2) AS issued_quote_direct_margin,
           count_if(kind = 'acceptance')::INT AS accepted_quote_count,
           count_if(kind = 'booking')::INT AS booked_sales_count,
           sum(if(kind = 'booking', dollars, 0))::DECIMAL(14, 2) AS booked_sales_dollars,
           sum(if(kind = 'booking', margin, 0))::DECIMAL(14, 2) AS booked_sales_direct_margin
    FROM events_after GROUP BY ALL
),
rows_before AS (SELECT * EXCLUDE (series) FROM daily),
differences AS (
    SELECT *, true AS is_after FROM (FROM rows_after EXCEPT FROM rows_before)
    UNION ALL
    SELECT *, false FROM (FROM rows_before EXCEPT FROM rows_after)
)
SELECT COLUMNS('_id$'), activity_date,
       if(count(*) = 2, 'update', if(bool_or(is_after), 'insert', 'delete')) AS merge_action,
       max(COLUMNS('_count$|_dollars$|_direct_margin$')) FILTER (is_after)
FROM differences GROUP BY ALL
