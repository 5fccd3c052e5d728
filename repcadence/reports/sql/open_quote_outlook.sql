SELECT rep_id, count(*) AS open_quotes, sum(dollars)::DECIMAL(18, 2) AS open_dollars,
       sum(chance) AS expected_acceptances, sum(dollars * chance) AS expected_dollars
FROM (
    SELECT quote_id, rep_id, coalesce(quote_amount, 0) AS dollars,
           1 - coalesce(product(1 - accepted_quotes / quotes_at_risk), 1) AS chance
    FROM aged_quotes q
    LEFT JOIN life_table t
      ON t.building_type IS NOT DISTINCT FROM q.building_type
     AND t.age_days - q.age_days BETWEEN 1 AND 30
    WHERE NOT is_accepted
    GROUP BY ALL
)
GROUP BY rep_id
