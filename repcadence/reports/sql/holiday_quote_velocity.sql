WITH open_days AS (
    SELECT m.month_start_date, count(*) FILTER (
        is_weekday AND NOT EXISTS (FROM dim_holiday WHERE holiday_date = on_date)
    ) AS n
    FROM calendar_months m
    JOIN calendar c ON date_diff('month', c.month_start_date, m.month_start_date) IN (1, 2, 3)
    GROUP BY ALL
)
SELECT rep_id, month_start_date, issued_last3::BIGINT AS issued_quotes_last3months,
       n::INT AS working_days_last3months,
       if(n = 0, NULL, issued_last3 / n) AS quotes_per_working_day
FROM outside_activity JOIN open_days USING (month_start_date)
WHERE NOT has_left AND fixed_tier IS DISTINCT FROM 'NA'
