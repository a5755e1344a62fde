"""Column expressions shared by the operators: time buckets, ratios, rounding, text."""
