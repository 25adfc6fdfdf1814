"""Models fitted to the trial data. Spark aggregates the rows; only coefficients are handled on a single node."""
