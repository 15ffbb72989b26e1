"""Set-based assessment operators: each maps DataFrames to a DataFrame."""
