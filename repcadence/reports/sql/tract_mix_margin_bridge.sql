WITH sided AS (
    SELECT month_start_date, coalesce(building_type = 'Tract/Production', false)::INT AS tract,
           coalesce(revenue_amt, 0) AS dollars, coalesce(direct_margin_amt, 0) AS margin
    FROM calendar_lines LEFT JOIN dim_project_type USING (project_type_id)
),
rates AS (
    SELECT month_start_date, sum(tract * dollars)::DOUBLE / nullif(sum(dollars), 0)::DOUBLE AS s,
           sum(tract * margin)::DOUBLE / nullif(sum(tract * dollars), 0)::DOUBLE AS t,
           sum((1 - tract) * margin)::DOUBLE / nullif(sum((1 - tract) * dollars), 0)::DOUBLE AS o
    FROM sided GROUP BY ALL
)
SELECT a.month_start_date, a.s AS tract_share, a.t AS tract_margin_rate, a.o AS other_margin_rate,
       (a.s - b.s) * (b.t - b.o) AS mix_effect,
       a.s * (a.t - b.t) + (1 - a.s) * (a.o - b.o) AS rate_effect
FROM rates a LEFT JOIN rates b ON a.month_start_date = b.month_start_date + INTERVAL 1 MONTH
