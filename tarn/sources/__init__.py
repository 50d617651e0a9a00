"""Data sources and sinks: Parquet directories, versioned tables, event logs and the run feed."""
