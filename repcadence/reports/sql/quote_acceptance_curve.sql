SELECT a.building_type, a.age_days, a.quotes_at_risk, a.accepted_quotes,
       1 - product(1 - b.accepted_quotes / b.quotes_at_risk) AS accepted_share
FROM life_table a
JOIN life_table b
  ON b.building_type IS NOT DISTINCT FROM a.building_type AND b.age_days <= a.age_days
GROUP BY ALL
