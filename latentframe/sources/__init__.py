"""Readers that load tables and raw files as typed DataFrames, and writers for job output."""
