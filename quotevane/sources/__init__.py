"""Readers and writers for input tables, per-stock partitions, CSV files and stored results."""
