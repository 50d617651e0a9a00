"""General-purpose DataFrame operators: bounded reads, SQL, data profiling and skew-safe building blocks."""
