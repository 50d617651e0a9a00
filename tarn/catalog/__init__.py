"""Table discovery, profiling, version history and schema evolution."""
