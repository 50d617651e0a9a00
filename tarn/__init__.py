"""Lakehouse operations on PySpark: versioned transforms, a run ledger, lineage and event-log analytics."""

__version__ = "0.1.0"
