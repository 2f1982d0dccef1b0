"""Linear algebra on DataFrames of vectors: matrix products, power iteration and least squares."""
