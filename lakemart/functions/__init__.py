"""Column expressions shared by the loads, models and reports."""
