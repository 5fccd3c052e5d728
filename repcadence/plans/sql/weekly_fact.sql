WITH per_week AS (
    SELECT series, week_start_date, coalesce(sum(COLUMNS('_count$|_dollars$|_direct_margin$')), 0)
    FROM calendar_daily GROUP BY series, week_start_date
),
aged AS (
    SELECT p.* REPLACE (w.week_start_date AS week_start_date),
           (w.week_start_date - p.week_start_date) // 7 AS age
    FROM per_week p, calendar_weeks w
)
SELECT s.* EXCLUDE (series), week_start_date,
       sum(if(age = 0, a.issued_quote_count, 0))::INT AS issued_quote_count,
       sum(if(age = 0, a.issued_quote_dollars, 0))::DECIMAL(14, 2) AS issued_quote_dollars,
       sum(if(age = 0, a.issued_quote_direct_margin, 0))::DECIMAL(14, 2)
           AS issued_quote_direct_margin,
       sum(if(age = 0, a.accepted_quote_count, 0))::INT AS accepted_quote_count,
       sum(if(age = 0, a.booked_sales_count, 0))::INT AS booked_sales_count,
       sum(if(age = 0, a.booked_sales_dollars, 0))::DECIMAL(14, 2) AS booked_sales_dollars,
       sum(if(age = 0, a.booked_sales_direct_margin, 0))::DECIMAL(14, 2)
           AS booked_sales_direct_margin,
       sum(if(age = 1, a.issued_quote_count, 0))::INT AS issued_quote_count_prior_week,
       sum(if(age = 1, a.issued_quote_dollars, 0))::DECIMAL(14, 2)
           AS issued_quote_dollars_prior_week,
       sum(if(age = 1, a.accepted_quote_count, 0))::INT AS accepted_quote_count_prior_week,
       sum(if(age = 1, a.booked_sales_dollars, 0))::DECIMAL(14, 2)
           AS booked_sales_dollars_prior_week,
       sum(if(age BETWEEN 1 AND 4, a.issued_quote_count, 0))::INT AS issued_quote_count_last4weeks,
       sum(if(age BETWEEN 1 AND 4, a.issued_quote_dollars, 0))::DECIMAL(14, 2)
           AS issued_quote_dollars_last4weeks,
       sum(if(age BETWEEN 1 AND 4, a.accepted_quote_count, 0))::INT
           AS accepted_quote_count_last4weeks,
       sum(if(age BETWEEN 1 AND 4, a.booked_sales_dollars, 0))::DECIMAL(14, 2)
           AS booked_sales_dollars_last4weeks,
       sum(if(age BETWEEN 1 AND 13, a.booked_sales_dollars, 0))::DECIMAL(14, 2)
           AS booked_sales_dollars_last13weeks
FROM active_series s JOIN aged a USING (series)
GROUP BY ALL
