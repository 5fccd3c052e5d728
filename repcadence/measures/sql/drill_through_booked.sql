WITH cards AS (
    SELECT rep_id,
           coalesce(sum(booked_sales_dollars) FILTER (on_date >= DATE '2026-03-01'), 0) AS in_month,
           coalesce(sum(booked_sales_dollars)
               FILTER (on_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'), 0)
                   AS in_three_months,
           coalesce(sum(booked_sales_dollars) FILTER (week_start_date = DATE '2026-03-09'), 0)
               AS in_week
    FROM calendar_daily GROUP BY ALL
)
SELECT rep_id, unnest(['Monthly', 'Quarterly', 'Weekly', 'Daily']) AS origin_page,
       unnest([in_month::DOUBLE, in_three_months::DOUBLE / 3, in_week::DOUBLE / 5, NULL])
           AS booked_value
FROM cards
