"""Relational building blocks of the reports; each maps DataFrames to a DataFrame."""
