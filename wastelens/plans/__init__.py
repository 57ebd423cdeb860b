"""Batch jobs that land, process and load data, and maintain the resulting tables."""
