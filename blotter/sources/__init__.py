"""Readers: CSV files, storage locations and raw feed lines."""

from blotter.sources.csv import DEFAULT_CSV_OPTIONS, merge_options, read_csv

__all__ = ["DEFAULT_CSV_OPTIONS", "merge_options", "read_csv"]
