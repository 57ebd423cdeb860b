"""Pack document pieces into fixed-length sequences.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The plan is built from the length histogram, whose size depends on the sequence length
rather than the corpus size. Each piece is then assigned to a slot by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.llm.tokens import ID_BYTES
from wastelens.operators.ranking import running_totals_in_blocks
from wastelens.scratch import materialize

_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
]


class Pattern(NamedTuple):
    """Layout of ``sequences`` packs of ``used`` tokens each. ``runs`` lists ``(length, repeats)``, longest first."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, num_sequences: int) -> "Pattern":
        """Return a pattern for ``num_sequences`` sequences with ``repeats`` more pieces of the given length."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.used + length * repeats, tuple(runs.items()), num_sequences)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs with enough space, creating new packs as needed.

    Each length adds at most two patterns, so there are at most ``2 * capacity`` patterns.
    """
    empty = Pattern(0, (), 0)
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, 1, assigned))
            if assigned < shortest.sequences:
                heapq.heappush(
                    patterns, shortest._replace(sequences=shortest.sequences - assigned)
                )
            remaining -= assigned
        # No existing pack has space, so each new pack is filled before the next is created.
        full_packs, remainder = divmod(remaining, capacity // length)
        if full_packs:
            heapq.heappush(
                patterns, empty.extended(length, capacity // length, full_packs)
            )
        if remainder:
            heapq.heappush(patterns, empty.extended(length, remainder, 1))
    return sorted(patterns, reverse=True)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Both are zero-based and leave no gaps. Duplicate rows are placed independently, and pieces of equal length are
    placed in input order. Pieces with a null or zero length are dropped; a piece longer than ``capacity`` raises
    ``ValueError``. Other columns are preserved unless they share a name with one of the two added columns. Empty
    input gives empty output.
    """
    indexed = materialize(
        pieces.drop("sequence_id", "offset")
        .filter(F.col("length") > 0)
        .select(
            F.struct("*").alias("record"),
            "length",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    histogram = dict(
        indexed.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than a sequence of {capacity}"
        )

    # A pattern has fewer than sqrt(2 * capacity) distinct lengths, so this table is bounded regardless of corpus size.
    slot_rows = np.array(
        list(_generate_slots(plan_patterns(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(slot_rows.T), _SLOT_COLUMNS)
    )
    ranked = running_totals_in_blocks(
        indexed, F.col("part"), [F.col("place")], {"rank": F.lit(1)}, ["length"]
    )
    rank = F.col("rank") - 1
    join_cond = (
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    rank_in_slot = rank - F.col("first_rank")
    return ranked.join(F.broadcast(slots), join_cond).select(
        "record.*",
        (
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, F.col("repeats"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + rank_in_slot % F.col("repeats") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and its ordered ``pieces`` for attention masking.

    Token IDs are padded to ``capacity`` unless the token count is already a power of two.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("used"),
    )
    pad_length = (
        F.when(F.bit_count("used") == 1, 0)
        .otherwise(capacity - F.col("used"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _generate_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per run of each pattern, with the rank range of its pieces and the position of the first."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * pattern.sequences
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.sequences
