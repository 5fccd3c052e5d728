"""Composable measures, their evaluation over the star schema, and the scorecards built on them."""
