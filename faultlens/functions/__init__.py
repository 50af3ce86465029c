"""Column expressions shared by the operators (email rule, id parsing, time buckets, JSON)."""
