-- The terms that the other statements build on, under the default settings.
WITH RECURSIVE
quotes AS (SELECT DISTINCT * FROM fact_quote_events),
lines AS (SELECT DISTINCT * FROM fact_booked_sales_lines),
goals AS (SELECT DISTINCT * FROM fact_rep_goals),
outside_reps AS (SELECT * FROM dim_sales_rep WHERE job_family_grouping = 'Outside Sales'),

calendar AS (
    SELECT DATE '2025-01-01' + n::INT AS on_date,
           on_date - (day(on_date)::INT - 1) AS month_start_date,
           on_date - (isodow(on_date)::INT - 1) AS week_start_date,
           make_date(year(on_date), quarter(on_date) * 3 - 2, 1) AS quarter_start_date,
           isodow(on_date) <= 5 AS is_weekday
    FROM range(DATE '2026-04-01' - DATE '2025-01-01') AS offsets(n)
),
calendar_months AS (SELECT DISTINCT month_start_date FROM calendar),
calendar_weeks AS (SELECT DISTINCT week_start_date FROM calendar),
calendar_quotes AS (SELECT * FROM quotes JOIN calendar ON on_date = issued_date),
calendar_lines AS (SELECT * FROM lines JOIN calendar ON on_date = booked_date),

-- The quotes as the change log leaves them.
merged_quotes AS (
    SELECT *, NULL::BIGINT AS last_change_id FROM quotes ANTI JOIN quote_changes USING (quote_id)
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (change_id, change_type, changed_at), change_id AS last_change_id
    FROM quote_changes
    WHERE change_type <> 'delete'
      AND change_id IN (SELECT max(change_id) FROM quote_changes GROUP BY quote_id)
),

-- One row per issue, acceptance and booking.
events AS (
    SELECT rep_id, home_branch_id, operational_branch_id, project_type_id, customer_id,
           [rep_id, home_branch_id, operational_branch_id, project_type_id, customer_id] AS series,
           kind, activity_date, dollars, margin, entered_at
    FROM (
        SELECT *, 'issue' AS kind, issued_date AS activity_date,
               quote_amount AS dollars, quote_direct_margin AS margin
        FROM quotes
        UNION ALL BY NAME
        SELECT *, 'acceptance' AS kind, accepted_date AS activity_date
        FROM quotes WHERE accepted_date IS NOT NULL
        UNION ALL BY NAME
        SELECT *, 'booking' AS kind, booked_date AS activity_date,
               revenue_amt AS dollars, direct_margin_amt AS margin
        FROM lines
    )
),
calendar_events AS (SELECT * FROM events JOIN calendar ON on_date = activity_date),
active_series AS (
    SELECT DISTINCT rep_id, home_branch_id, operational_branch_id, project_type_id, customer_id,
           series
    FROM calendar_events
),

daily AS (
    SELECT rep_id, home_branch_id, operational_branch_id, project_type_id, customer_id, series,
           activity_date,
           count_if(kind = 'issue')::INT AS issued_quote_count,
           sum(if(kind = 'issue', dollars, 0))::DECIMAL(14, 2) AS issued_quote_dollars,
           sum(if(kind = 'issue', margin, 0))::DECIMAL(14, 2) AS issued_quote_direct_margin,
           count_if(kind = 'acceptance')::INT AS accepted_quote_count,
           count_if(kind = 'booking')::INT AS booked_sales_count,
           sum(if(kind = 'booking', dollars, 0))::DECIMAL(14, 2) AS booked_sales_dollars,
           sum(if(kind = 'booking', margin, 0))::DECIMAL(14, 2) AS booked_sales_direct_margin
    FROM events
    GROUP BY ALL
),
calendar_daily AS (SELECT * FROM daily JOIN calendar ON on_date = activity_date),

-- Every daily row seen from every month: age is how many months earlier it lies.
aged_by_month AS (
    SELECT d.series, m.month_start_date,
           date_diff('month', d.month_start_date, m.month_start_date) AS age,
           coalesce(COLUMNS('_count$|_dollars$|_direct_margin$'), 0)
    FROM calendar_daily d, calendar_months m
),
monthly AS (
    SELECT s.* EXCLUDE (series), a.month_start_date,
           sum(if(age = 0, a.issued_quote_count, 0))::INT AS issued_quote_count,
           sum(if(age = 0, a.issued_quote_dollars, 0))::DECIMAL(14, 2) AS issued_quote_dollars,
           sum(if(age = 0, a.issued_quote_direct_margin, 0))::DECIMAL(14, 2)
               AS issued_quote_direct_margin,
           sum(if(age = 0, a.accepted_quote_count, 0))::INT AS accepted_quote_count,
           sum(if(age = 0, a.booked_sales_count, 0))::INT AS booked_sales_count,
           sum(if(age = 0, a.booked_sales_dollars, 0))::DECIMAL(14, 2) AS booked_sales_dollars,
           sum(if(age = 0, a.booked_sales_direct_margin, 0))::DECIMAL(14, 2)
               AS booked_sales_direct_margin,
           sum(if(age = 1, a.issued_quote_count, 0))::INT AS issued_quote_count_prior_month,
           sum(if(age = 1, a.issued_quote_dollars, 0))::DECIMAL(14, 2)
               AS issued_quote_dollars_prior_month,
           sum(if(age = 1, a.accepted_quote_count, 0))::INT AS accepted_quote_count_prior_month,
           sum(if(age = 1, a.booked_sales_dollars, 0))::DECIMAL(14, 2)
               AS booked_sales_dollars_prior_month,
           sum(if(age IN (1, 2, 3), a.issued_quote_count, 0))::INT
               AS issued_quote_count_last3months,
           sum(if(age IN (1, 2, 3), a.issued_quote_dollars, 0))::DECIMAL(14, 2)
               AS issued_quote_dollars_last3months,
           sum(if(age IN (1, 2, 3), a.accepted_quote_count, 0))::INT
               AS accepted_quote_count_last3months,
           sum(if(age IN (1, 2, 3), a.booked_sales_dollars, 0))::DECIMAL(14, 2)
               AS booked_sales_dollars_last3months,
           sum(if(age BETWEEN 1 AND 12, a.booked_sales_dollars, 0))::DECIMAL(14, 2)
               AS booked_sales_dollars_last12months,
           (count(g.rep_id) > 0)::INT AS has_monthly_goal_flag
    FROM active_series s
    JOIN aged_by_month a USING (series)
    LEFT JOIN goals g ON g.rep_id = s.rep_id AND g.month_start_date = a.month_start_date
    GROUP BY ALL
),

-- Every rostered rep in every month. fixed_tier is set where tenure alone decides all tiers.
roster_months AS (
    SELECT *, month_start_date - hire_date AS days_since_hire,
           coalesce(termination_date < month_start_date, false) AS has_left,
           if(hire_date > last_day(month_start_date), 'NA',
              if(days_since_hire < 180, '1-New Hire', NULL)) AS fixed_tier
    FROM (SELECT * FROM dim_sales_rep, calendar_months)
    LEFT JOIN goals USING (rep_id, month_start_date)
),
-- The tier earned by reaching none, one, two or three thresholds.
tier_scale AS (
    SELECT ['2-High Focus', '3-Medium Focus', '4-Low Focus', '5-Exceeding Goal'] AS earned,
           [0.5, 0.75, 1] AS goal_shares,
           [15000, 30000] AS monthly_averages
),
rep_tiers AS (
    SELECT rep_id, month_start_date,
           booked::DECIMAL(18, 2) AS booked_sales_dollars,
           best3::DECIMAL(18, 2) AS booked_sales_dollars_last3months,
           best12::DECIMAL(18, 2) AS booked_sales_dollars_last12months,
           goal_amount, days_since_hire::INT AS days_since_hire,
           coalesce(fixed_tier, CASE
               WHEN goal_amount IS NULL THEN '6-No Monthly Goal'
               WHEN goal_amount = 0 OR booked * sign(goal_amount) < 0.5 * abs(goal_amount)
                   THEN '2-High Focus'
               WHEN booked * sign(goal_amount) < 0.75 * abs(goal_amount) THEN '3-Medium Focus'
               WHEN booked * sign(goal_amount) < abs(goal_amount) THEN '4-Low Focus'
               ELSE '5-Exceeding Goal'
           END) AS budget_tier,
           coalesce(fixed_tier, CASE
               WHEN best3 < 3 * 15000 THEN '2-High Focus'
               WHEN best3 < 3 * 30000 THEN '3-Medium Focus'
               ELSE '4-Low Focus'
           END) AS three_month_booked_tier,
           coalesce(fixed_tier, CASE
               WHEN best12 < 12 * 15000 THEN '2-High Focus'
               WHEN best12 < 12 * 30000 THEN '3-Medium Focus'
               ELSE '4-Low Focus'
           END) AS twelve_month_booked_tier
    FROM (
        SELECT rep_id, month_start_date, sum(booked_sales_dollars) AS booked,
               max(booked_sales_dollars_last3months) AS best3,
               max(booked_sales_dollars_last12months) AS best12
        FROM monthly GROUP BY ALL
    ) JOIN roster_months USING (rep_id, month_start_date), tier_scale
    WHERE NOT has_left
),
outside_tiers AS (SELECT * FROM rep_tiers SEMI JOIN outside_reps USING (rep_id)),
finished_monthly AS (
    SELECT monthly.*, coalesce(has_left, false)::INT AS termination_repress,
           budget_tier, three_month_booked_tier, twelve_month_booked_tier
    FROM monthly
    LEFT JOIN roster_months USING (rep_id, month_start_date)
    LEFT JOIN rep_tiers USING (rep_id, month_start_date)
),

-- Every rostered rep's figures in every month, zero where idle.
roster_activity AS (
    SELECT r.*,
           coalesce(sum(issued_quote_count), 0) AS issued,
           coalesce(sum(issued_quote_dollars), 0) AS quoted,
           coalesce(sum(accepted_quote_count), 0) AS accepted,
           coalesce(sum(booked_sales_dollars), 0) AS booked,
           coalesce(sum(issued_quote_count_last3months), 0) AS issued_last3,
           coalesce(sum(booked_sales_dollars_last3months), 0) AS booked_last3
    FROM roster_months r LEFT JOIN monthly USING (rep_id, month_start_date)
    GROUP BY ALL
),
outside_activity AS (SELECT * FROM roster_activity SEMI JOIN outside_reps USING (rep_id)),

-- Quotes by the age at which they were accepted, or are open on the calendar's last day.
aged_quotes AS (
    SELECT quote_id, rep_id, quote_amount, building_type,
           coalesce(accepted_date <= DATE '2026-03-31', false) AS is_accepted,
           (if(is_accepted, accepted_date, DATE '2026-03-31') - issued_date)::INT AS age_days
    FROM calendar_quotes LEFT JOIN dim_project_type USING (project_type_id)
    WHERE age_days >= 0
),
life_table AS (
    SELECT ages.building_type, ages.age_days, count(*) AS quotes_at_risk,
           count(*) FILTER (q.is_accepted AND q.age_days = ages.age_days) AS accepted_quotes
    FROM (SELECT DISTINCT building_type, age_days FROM aged_quotes) ages
    JOIN aged_quotes q
      ON q.building_type IS NOT DISTINCT FROM ages.building_type AND q.age_days >= ages.age_days
    GROUP BY ALL
),

-- Each ladder unit with itself and every unit below it, and the branches that these cover.
units_below AS (
    SELECT unit_id, unit_id AS below FROM dim_org_unit
    UNION
    SELECT u.unit_id, child.unit_id
    FROM units_below u JOIN dim_org_unit child ON child.parent_unit_id = u.below
),
unit_branches AS (
    SELECT DISTINCT u.unit_id, o.branch_id
    FROM units_below u JOIN dim_org_unit o ON o.unit_id = u.below
    WHERE o.branch_id IS NOT NULL
),

-- The order files' data lines, split into fields, judged and typed.
file_fields AS (
    SELECT *, [if(f LIKE '"%"', f[2:-2], f) FOR f IN string_split(raw_line, ',')] AS field
    FROM booking_file_lines WHERE line_no <> 1
),
judged_file_lines AS (
    SELECT *,
           len(field) = 10
           AND list_bool_and([regexp_full_match(f, '(-?[0-9]{1,18})?') FOR f IN field[1:6]])
           AND (field[7] = '' OR regexp_full_match(field[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND TRY_CAST(field[7] AS DATE) >= DATE '0001-01-01')
           AND list_bool_and(
               [regexp_full_match(f, '(-?[0-9]{1,10}(\.[0-9]{1,2})?)?') FOR f IN field[8:10]]
           ) AS well_formed,
           if(well_formed, if(field[1] = '', 'missing_key', 'loaded'), 'malformed') AS status,
           if(status = 'loaded', [nullif(f, '') FOR f IN field], NULL) AS kept
    FROM file_fields
),
parsed_file_lines AS (
    SELECT file_name, line_no, file_line_id, status,
           kept[1]::BIGINT AS order_line_id, kept[2]::BIGINT AS rep_id,
           kept[3]::BIGINT AS home_branch_id, kept[4]::BIGINT AS operational_branch_id,
           kept[5]::BIGINT AS project_type_id, kept[6]::BIGINT AS customer_id,
           kept[7]::DATE AS booked_date, kept[8]::DECIMAL(12, 2) AS revenue_amt,
           kept[9]::DECIMAL(12, 2) AS cost_amt, kept[10]::DECIMAL(12, 2) AS direct_margin_amt
    FROM judged_file_lines
)
