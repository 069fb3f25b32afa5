"""NumPy kernels that process one bounded block of rows. Spark builds the blocks and combines the results."""
