"""Reusable DataFrame operators: cleaning steps and skew-tolerant joins, ranking and graph algorithms."""
