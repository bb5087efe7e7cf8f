"""The jobs, grouped by subject, as functions from DataFrames to DataFrames."""
