"""Reports assembled from the operators, each a function of line-table DataFrames."""
