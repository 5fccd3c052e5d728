WITH main_branches AS (
    SELECT rep_id, month_start_date, home_branch_id
    FROM calendar_events
    WHERE home_branch_id IS NOT NULL AND kind <> 'acceptance'
    GROUP BY rep_id, month_start_date, home_branch_id
    QUALIFY row_number() OVER (
        PARTITION BY rep_id, month_start_date ORDER BY count(*) DESC, home_branch_id
    ) = 1
),
spells AS (
    SELECT rep_id, home_branch_id, min(month_start_date) AS valid_from, moved_on - 1 AS valid_to
    FROM (
        SELECT *, (
            SELECT min(later.month_start_date) FROM main_branches later
            WHERE later.rep_id = m.rep_id AND later.month_start_date > m.month_start_date
              AND later.home_branch_id <> m.home_branch_id
        ) AS moved_on
        FROM main_branches m
    )
    GROUP BY rep_id, home_branch_id, moved_on
)
SELECT spells.*, spells.home_branch_id IS NOT DISTINCT FROM r.home_branch_id AS is_roster_branch
FROM spells JOIN dim_sales_rep r USING (rep_id)
