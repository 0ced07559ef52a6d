"""DataFrame operators for the grid jobs. Each is a plain function of DataFrames."""
