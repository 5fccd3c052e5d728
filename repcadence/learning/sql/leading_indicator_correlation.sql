WITH cells AS (
    SELECT indicator_name, position, n::INT AS lead_months
    FROM (VALUES ('issued_quote_count', 1), ('issued_quote_dollars', 2),
        ('accepted_quote_count', 3),
                 ('booked_sales_dollars', 4)) AS indicators(indicator_name, position),
         range(1, 4) AS leads(n)
),
pairs AS (
    SELECT date_diff('month', a.month_start_date, b.month_start_date) AS months_apart,
           [a.issued::DOUBLE, a.quoted::DOUBLE, a.accepted::DOUBLE, a.booked::DOUBLE] AS earlier,
           b.booked::DOUBLE AS later
    FROM outside_activity a JOIN outside_activity b USING (rep_id)
    WHERE (a.hire_date > a.month_start_date) IS NOT TRUE
      AND (a.termination_date < last_day(b.month_start_date)) IS NOT TRUE
)
SELECT indicator_name, lead_months, count(later) AS pair_count,
       if(count(DISTINCT earlier[position]) > 1 AND count(DISTINCT later) > 1,
          corr(earlier[position], later), NULL) AS correlation
FROM cells LEFT JOIN pairs ON months_apart = lead_months
GROUP BY ALL
