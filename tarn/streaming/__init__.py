"""Streaming jobs that keep warehouse tables up to date.

Results must include every event, however late, so no watermark can be used to evict state. State is therefore kept in
the target table rather than in a state store that would grow unbounded. Each micro-batch is a single idempotent
commit, so restarts do not affect the result.
"""
