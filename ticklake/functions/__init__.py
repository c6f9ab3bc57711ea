"""Column expressions shared by the operators: JSON fields, rules, rounding, time."""
