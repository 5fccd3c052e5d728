"""Sales productivity analytics on Spark: fact tables, tiers, reports, streaming and predictions."""
