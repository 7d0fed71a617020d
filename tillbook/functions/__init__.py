"""Shared building blocks: column expressions (date parsing, money), equal-width
binning, exact distributed ranks, tiles and percentiles, and the text of the
DuckDB statements used to test the jobs."""
