"""Reports for sales leadership and branch managers. Each takes a ``SalesModel``."""
