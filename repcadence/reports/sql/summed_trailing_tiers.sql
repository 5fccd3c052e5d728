WITH books AS (
    SELECT rep_id, month_start_date,
           sum(booked_sales_dollars_last3months)::DECIMAL(18, 2) AS book3,
           sum(booked_sales_dollars_last12months)::DECIMAL(18, 2) AS book12
    FROM monthly GROUP BY ALL
),
judged AS (
    SELECT books.*,
           coalesce(fixed_tier, earned[1 + (book3 >= 45000)::INT + (book3 >= 90000)::INT]) AS tier3,
           coalesce(fixed_tier, earned[1 + (book12 >= 180000)::INT + (book12 >= 360000)::INT])
               AS tier12
    FROM books JOIN roster_months USING (rep_id, month_start_date), tier_scale
)
SELECT rep_id, month_start_date,
       book3 AS booked_sales_dollars_last3months, book12 AS booked_sales_dollars_last12months,
       tier3 AS three_month_booked_tier, tier12 AS twelve_month_booked_tier,
       tier3 <> t.three_month_booked_tier OR tier12 <> t.twelve_month_booked_tier
           AS differs_from_default
FROM judged JOIN rep_tiers t USING (rep_id, month_start_date)
