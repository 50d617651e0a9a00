"""Monitor multiple Spark applications using their event logs and polled task lists."""
