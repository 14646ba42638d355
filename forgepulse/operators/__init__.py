"""Transformations from DataFrames to DataFrames; they know nothing of where the rows are stored."""
