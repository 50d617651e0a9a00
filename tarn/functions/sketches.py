"""Distinct-count aggregates as SQL strings, so that a profile of hundreds of columns is built in a single JVM call."""

# 2**13 registers: a standard error of 1.2%, and at most 8 KB per sketch.
_LOG2_REGISTERS = 13


def distinct_sketch(value: str) -> str:
    """Return SQL for a HyperLogLog sketch of the non-null values. Values are hashed first to support any type."""
    return f"hll_sketch_agg(xxhash64({value}), {_LOG2_REGISTERS}) FILTER (WHERE {value} IS NOT NULL)"


def estimated_distinct(value: str) -> str:
    """Return SQL for the approximate count of distinct non-null values."""
    return f"hll_sketch_estimate({distinct_sketch(value)})"


def exact_distinct(value: str) -> str:
    """Return SQL for the exact count of distinct non-null values, which requires shuffling them."""
    return f"count(DISTINCT {value})"
