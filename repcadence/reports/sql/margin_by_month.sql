SELECT month_start_date,
       coalesce(sum(revenue_amt), 0)::DECIMAL(18, 2) AS booked_sales_dollars,
       coalesce(sum(direct_margin_amt), 0)::DECIMAL(18, 2) AS booked_sales_direct_margin,
       if(booked_sales_dollars = 0, NULL,
          round(booked_sales_direct_margin::DOUBLE / booked_sales_dollars::DOUBLE * 100, 1))
           AS direct_margin_pct
FROM calendar_months LEFT JOIN calendar_lines USING (month_start_date)
WHERE EXISTS (FROM calendar_events)
GROUP BY month_start_date ORDER BY ALL
