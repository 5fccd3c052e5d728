"""Domain-agnostic DataFrame operators: joins, time series, ranking and graphs."""
