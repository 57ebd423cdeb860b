"""Null-safe row comparison: null equals null and differs from the empty string."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the given columns.

    ``xxhash64`` skips nulls, so ``(null, "a")`` and ``("a", null)`` would collide without the null flags.
    """
    return F.xxhash64(
        *(expr for name in columns for expr in (F.isnull(name), F.col(name)))
    )


def differing_columns(columns: Iterable[str]) -> Column:
    """Return an aggregate listing the columns whose values differ within the group, in the given order."""

    def has_multiple_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return F.array_compact(
        F.array(*(F.when(has_multiple_values(name), name) for name in columns))
    )
