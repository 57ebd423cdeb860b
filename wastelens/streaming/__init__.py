"""Structured Streaming jobs that incrementally update tables as sheets, items and updates arrive.

Every job checkpoints to the lake and writes idempotently, so it can be stopped and restarted at any point
without data loss or duplicates. No job uses a watermark: visits are entered up to a month late and messages
can be redelivered at any time, and both must be counted exactly once.
"""
