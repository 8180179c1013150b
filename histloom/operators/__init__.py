"""DataFrame operators of the history load: pure functions from DataFrames to a DataFrame."""
