WITH still_open AS (
    SELECT rep_id, last_day(month_start_date) AS month_end_date,
           month_end_date - issued_date AS age, coalesce(quote_amount, 0) AS dollars
    FROM quotes, calendar_months
    WHERE age >= 0 AND (accepted_date IS NULL OR accepted_date > month_end_date)
)
SELECT rep_id, month_end_date, count(*) AS open_quotes,
       sum(dollars)::DECIMAL(18, 2) AS open_dollars,
       sum(if(age <= 30, dollars, 0))::DECIMAL(18, 2) AS dollars_0_30,
       sum(if(age BETWEEN 31 AND 90, dollars, 0))::DECIMAL(18, 2) AS dollars_31_90,
       sum(if(age > 90, dollars, 0))::DECIMAL(18, 2) AS dollars_over_90
FROM still_open GROUP BY ALL
