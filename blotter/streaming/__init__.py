"""Continuous loads: CSV files as they land, and case updates as they arrive."""
