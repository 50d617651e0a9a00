"""Lineage: the typed graph of runs and dataset versions, graph traversals, and lineage listener events."""
