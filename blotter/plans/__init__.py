"""Whole jobs: the report load, the delivery-feed load and batch reloads."""
