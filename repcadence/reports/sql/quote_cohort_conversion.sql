WITH waited AS (
    SELECT *, if(accepted_date >= issued_date, accepted_date - issued_date, NULL) AS wait
    FROM calendar_quotes LEFT JOIN dim_project_type USING (project_type_id)
)
SELECT month_start_date AS issue_month, building_type, count(*) AS quote_count,
       count(wait) AS won_count, count(*) FILTER (wait <= 30) AS won_within_30_days,
       coalesce(sum(quote_amount) FILTER (wait >= 0), 0)::DECIMAL(18, 2) AS won_dollars,
       count(wait) / count(*) AS conversion_rate, median(wait::DOUBLE) AS median_wait_days
FROM waited GROUP BY ALL
