SELECT month_start_date, days_after_close,
       count(*) FILTER (is_in) AS entered_lines,
       count(*) FILTER (NOT is_in) AS outstanding_lines,
       coalesce(sum(revenue_amt) FILTER (is_in), 0)::DECIMAL(18, 2) AS entered_dollars,
       entered_dollars / nullif(sum(revenue_amt), 0) AS entered_share
FROM (
    SELECT *, entered_at < last_day(booked_date) + days_after_close + 1 AS is_in
    FROM calendar_lines, unnest([0, 3, 7, 14, 30, 60]) AS waits(days_after_close)
)
GROUP BY month_start_date, days_after_close
