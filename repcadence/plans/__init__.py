"""Fact table transformations and the batch jobs that load, refresh and update the warehouse."""
