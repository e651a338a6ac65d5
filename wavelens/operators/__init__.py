"""Reusable DataFrame operators: cohort counts, exact percentiles, profiling, series."""
