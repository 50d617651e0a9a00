"""Spark ML models trained on the ledger and on task metrics."""
