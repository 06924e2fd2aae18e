"""The business reports, each a function from input DataFrames to a report DataFrame."""
