"""Reports and analyses. Each takes DataFrames and returns a DataFrame without writing output."""
