"""Source table audits and source-to-fact reconciliation checks."""
