"""DataFrame-in, DataFrame-out operators: cleaning, splitting, features,
additive effects and their penalty sweeps, profiling statistics,
factorization and table merges."""
