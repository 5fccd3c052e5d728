SELECT * FROM rep_tiers
