"""Spark jobs that ingest, clean, store and analyse records of food discarded by retailers."""

__version__ = "0.1.0"
