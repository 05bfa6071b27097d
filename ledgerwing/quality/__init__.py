"""Column profiling and key constraint audits for the source tables."""
