WITH layers(layer, row_count) AS (
    SELECT 'raw', count(*) FROM events WHERE kind <> 'acceptance'
    UNION ALL SELECT 'daily', count(*) FROM daily
    UNION ALL SELECT 'weekly', count(*) FROM active_series, calendar_weeks
    UNION ALL SELECT 'monthly', count(*) FROM active_series, calendar_months
    UNION ALL SELECT 'outside_calendar', count(*)
    FROM daily ANTI JOIN calendar ON on_date = activity_date
),
placed AS (
    SELECT events.*, unnest(
        ['raw', 'daily'] || if(on_date IS NULL, ['outside_calendar'], ['weekly', 'monthly'])
    ) AS layer
    FROM events LEFT JOIN calendar ON on_date = activity_date
)
SELECT layer, row_count,
       count(*) FILTER (kind = 'issue') AS issued_quote_count,
       coalesce(sum(dollars) FILTER (kind = 'issue'), 0)::DECIMAL(18, 2) AS issued_quote_dollars,
       coalesce(sum(margin) FILTER (kind = 'issue'), 0)::DECIMAL(18, 2)
           AS issued_quote_direct_margin,
       count(*) FILTER (kind = 'acceptance') AS accepted_quote_count,
       count(*) FILTER (kind = 'booking') AS booked_sales_count,
       coalesce(sum(dollars) FILTER (kind = 'booking'), 0)::DECIMAL(18, 2) AS booked_sales_dollars,
       coalesce(sum(margin) FILTER (kind = 'booking'), 0)::DECIMAL(18, 2)
           AS booked_sales_direct_margin
FROM layers LEFT JOIN placed USING (layer)
GROUP BY ALL
