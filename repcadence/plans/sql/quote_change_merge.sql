SELECT * FROM merged_quotes
