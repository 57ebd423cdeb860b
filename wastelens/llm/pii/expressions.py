"""Array and string expressions that run in near-linear time, even on long texts with many spans."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CODE_POINT_BYTES = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, using the Hillis-Steele algorithm."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: F.when(i < stride, x).otherwise(merge(acc[i - stride], x))
        )

    return let(
        values,
        lambda xs: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(xs) + 1).cast("int")), xs, scan_step
        ),
    )


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so ``slice_code_points`` avoids the scan from the start that UTF-8 needs."""
    return F.encode(text, "UTF-32")


def slice_code_points(
    code_points: Column, start: Column, end: Column | None = None
) -> Column:
    """Decode the range ``[start, end)`` of a ``to_code_points`` result. ``end`` defaults to the end of the text."""
    num_bytes = (
        F.length(code_points) if end is None else (end - start) * _CODE_POINT_BYTES
    )
    byte_slice = F.substring(code_points, start * _CODE_POINT_BYTES + 1, num_bytes)
    # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")
