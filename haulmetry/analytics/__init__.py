"""Batch analyses. Each takes raw tables as DataFrames and returns its report as a DataFrame."""
