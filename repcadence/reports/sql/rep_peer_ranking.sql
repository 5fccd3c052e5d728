SELECT rep_id, month_start_date, region, booked_last3::DECIMAL(18, 2) AS booked_last3months,
       count(*) OVER peers AS peer_count,
       rank() OVER (PARTITION BY month_start_date, region ORDER BY booked_last3 DESC) AS peer_rank,
       median(booked_last3::DOUBLE) OVER peers AS peer_median
FROM outside_activity LEFT JOIN dim_branch ON branch_id = home_branch_id
WHERE month_start_date >= DATE '2025-04-01' AND fixed_tier IS NULL AND NOT has_left
WINDOW peers AS (PARTITION BY month_start_date, region)
