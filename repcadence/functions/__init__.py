"""Column expressions: exact money arithmetic, periods, roster predicates and tier rules."""
