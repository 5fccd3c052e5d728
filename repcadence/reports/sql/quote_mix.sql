SELECT m.month_start_date, building_type,
       coalesce(sum(dollars) FILTER (kind = 'issue' AND e.month_start_date = m.month_start_date), 0)
           ::DECIMAL(18, 2) AS issued_quote_dollars
FROM calendar_events e JOIN dim_project_type USING (project_type_id), calendar_months m
GROUP BY ALL ORDER BY ALL
