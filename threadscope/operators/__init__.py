"""Building blocks of the jobs, each a function from DataFrames to a DataFrame."""
