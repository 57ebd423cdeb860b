"""Substring deduplication: remove passages that already occur in an earlier document.

The documents are shuffled once into chunks that fit in memory, and each chunk is processed in three passes:

1. Recompression assigns each window of words a high-level symbol, its anchor. Anchors that occur in more than one
   document identify candidate duplicates.
2. The candidate windows are verified by fingerprint, which also finds the first document containing each.
3. Windows that first occur in an earlier document are removed.

Between passes, only hashes are shuffled, packed into arrays. A chunk emits each hash at most twice, so even a
passage that occurs in a third of all documents does not cause task skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    to_list_array,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
)
from wastelens.llm.draws import assign_random_buckets
from wastelens.llm.recompression import anchors
from wastelens.llm.words import EncodedWords, hash_strings, ngram_hashes, split_words
from wastelens.session import shuffle_partitions

CHUNK_BYTES = 6 * 1024 * 1024

_ROW_BYTES = 64
_MAX_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>, text string"


def remove_duplicate_substrings(
    documents: DataFrame, window_size: int, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every span of ``window_size`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input, before any removal. Returns one row per document: ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` spans (zero-based word positions, end exclusive), and ``text``, the
    remaining words joined by single spaces. Words are split on ASCII whitespace and compared without normalization.

    Null text is treated as empty, and texts shorter than a window keep all their words. Rows with the same id,
    including duplicate rows, are not deduplicated against each other, and null ids sort last. Other columns are
    dropped. Empty input produces empty output.
    """
    row_size = (F.zeroifnull(F.octet_length("text")) + _ROW_BYTES).alias("bytes")
    rows = documents.select(F.col("doc_id").cast("long"), "text", row_size)
    buckets = assign_random_buckets(
        rows,
        ["doc_id", "text"],
        chunk_bytes,
        shuffle_partitions(rows.sparkSession),
        seed=0,
    )
    chunks = buckets.rows.select(
        F.col("bucket").alias("chunk"), "doc_id", "text"
    ).groupBy("chunk")
    num_buckets = np.uint64(buckets.number)

    def emit_anchors(rows: pa.Table) -> pa.Table:
        chunk = _Chunk.of(rows, window_size)
        anchor_hashes = chunk.anchors()
        anchor_hashes = anchor_hashes[
            chunk.first_two_holders(anchor_hashes, chunk.starts)
        ]
        return _pack_messages(
            "bucket",
            anchor_hashes % num_buckets,
            sender=chunk.number,
            anchors=anchor_hashes.view(np.int64),
        )

    def emit_candidates(rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        chunk = _Chunk.of(rows, window_size)
        anchor_hashes = chunk.anchors()
        is_candidate = np.asarray(
            pc.is_in(
                anchor_hashes.view(np.int64),
                pa.array(flatten_list_array(shared_anchors["anchors"])[0]),
            )
        )
        anchor_hashes = anchor_hashes[is_candidate]
        starts = chunk.starts[is_candidate]
        fingerprints = chunk.fingerprints()[starts]
        selected = chunk.first_two_holders(fingerprints, starts)
        # Including the anchor in the bucket key helps separate windows whose fingerprints collide.
        return _pack_messages(
            "bucket",
            (anchor_hashes[selected] + fingerprints[selected]) % num_buckets,
            sender=chunk.number,
            fingerprints=fingerprints[selected].view(np.int64),
            ids=chunk.ids[starts[selected]],
            starts=starts[selected].astype(np.int32),
        )

    def remove_duplicates(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        chunk = _Chunk.of(rows, window_size)
        return chunk.without(
            chunk.from_these_on(flatten_list_array(duplicates["starts"])[0])
        )

    anchor_messages = chunks.applyInArrow(
        emit_anchors, "bucket long, sender long, anchors array<long>"
    )
    shared_anchors = anchor_messages.groupBy("bucket").applyInArrow(
        _find_shared_anchors, "chunk long, anchors array<long>"
    )
    candidates = chunks.cogroup(shared_anchors.groupBy("chunk")).applyInArrow(
        emit_candidates,
        "bucket long, sender long, fingerprints array<long>, ids array<long>, starts array<int>",
    )
    duplicates = candidates.groupBy("bucket").applyInArrow(
        _find_duplicate_windows, "chunk long, starts array<int>"
    )
    return chunks.cogroup(duplicates.groupBy("chunk")).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _Chunk:
    """Documents sorted by id and flattened into a single word sequence.

    ``hashes`` and ``ids`` hold each word's hash and document id, and ``starts`` holds the window start positions.
    """

    number: int
    window: int
    doc_ids: pa.ChunkedArray
    words: EncodedWords
    hashes: np.ndarray
    ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, window_size: int) -> "_Chunk":
        """Build a chunk, sorting the rows so that word positions match across passes regardless of input order."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        words = split_words(rows["text"])
        lengths = np.diff(words.bounds)
        ids = np.repeat(rows["doc_id"].fill_null(_MAX_ID).to_numpy(), lengths)
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(lengths - window_size + 1, 0)
        )
        hashes = hash_strings(words.vocabulary)[words.codes]
        return cls(
            rows["chunk"][0].as_py(),
            window_size,
            rows["doc_id"],
            words,
            hashes,
            ids,
            starts,
        )

    def anchors(self) -> np.ndarray:
        """Return the anchor of each window in ``starts``."""
        return anchors(self.hashes, self.window)[self.starts]

    def fingerprints(self) -> np.ndarray:
        """Return the fingerprint of the window starting at each word position."""
        return ngram_hashes(self.hashes, self.window)

    def first_two_holders(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of each value's first occurrence and its first occurrence under another document id."""
        run_starts = np.flatnonzero(is_run_start(values, self.ids[starts]))
        codes = pa.array(values[run_starts]).dictionary_encode().indices.to_numpy()
        ids = self.ids[starts[run_starts]]
        # Dictionary codes are assigned in order of first appearance.
        first_indices = np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))
        other_doc_indices = np.flatnonzero(ids != ids[first_indices][codes])
        second_indices = other_doc_indices[
            np.unique(codes[other_doc_indices], return_index=True)[1]
        ]
        return run_starts[np.sort(np.concatenate([first_indices, second_indices]))]

    def from_these_on(self, duplicate_starts: np.ndarray) -> np.ndarray:
        """Return the start positions of the given windows and of all their later occurrences in the chunk."""
        fingerprints = self.fingerprints()
        duplicate_starts = np.append(np.sort(duplicate_starts), len(self.hashes))
        match_indices = (
            pc.index_in(
                fingerprints[self.starts], pa.array(fingerprints[duplicate_starts[:-1]])
            )
            .fill_null(-1)
            .to_numpy()
        )
        return self.starts[self.starts >= duplicate_starts[match_indices]]

    def without(self, starts: np.ndarray) -> pa.Table:
        """Remove the windows at ``starts`` and return one result row per document."""
        coverage_deltas = np.zeros(len(self.hashes) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window] -= 1
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        offsets = self.words.bounds
        retained_offsets = lengths_to_offsets(keep_mask)[offsets]
        retained_words = to_list_array(
            retained_offsets,
            self.words.vocabulary.cast(pa.string()).take(self.words.codes[keep_mask]),
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - retained_offsets),
                "removed": _positions_to_spans(np.flatnonzero(~keep_mask), offsets),
                "text": pc.binary_join(retained_words, " "),
            }
        )


def _positions_to_spans(positions: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Merge sorted word positions into contiguous spans, relative to the start of each document."""
    doc_indices = offsets_to_parent_indices(np.searchsorted(positions, offsets))
    run_starts = np.flatnonzero(
        is_run_start(positions - np.arange(len(positions)), doc_indices)
    )
    starts = positions[run_starts] - offsets[doc_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_starts, append=len(positions))], ["start", "end"]
    )
    return to_list_array(np.searchsorted(positions[run_starts], offsets), spans)


def _find_shared_anchors(parcels: pa.Table) -> pa.Table:
    """Return each chunk's anchors that occur in more than one document."""
    anchor_hashes, senders = _unpack_messages(parcels, "anchors")
    codes = pa.array(anchor_hashes).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes)[codes] > 1
    return _pack_messages("chunk", senders[is_shared], anchors=anchor_hashes[is_shared])


def _find_duplicate_windows(parcels: pa.Table) -> pa.Table:
    """Return the start positions of each chunk's windows that also occur in a document with a smaller id."""
    fingerprints, senders = _unpack_messages(parcels, "fingerprints")
    codes = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    ids = flatten_list_array(parcels["ids"])[0]
    min_ids = np.full(len(codes), _MAX_ID)
    np.minimum.at(min_ids, codes, ids)
    is_duplicate = ids > min_ids[codes]
    return _pack_messages(
        "chunk",
        senders[is_duplicate],
        starts=flatten_list_array(parcels["starts"])[0][is_duplicate],
    )


def _unpack_messages(parcels: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = flatten_list_array(parcels[column])
    return values, np.repeat(parcels["sender"].to_numpy(), np.diff(offsets))


def _pack_messages(
    key_col: str,
    receivers: np.ndarray,
    sender: int | None = None,
    **payload: np.ndarray
) -> pa.Table:
    """Group the payload values into arrays, returning one row per receiver, keyed by ``key_col``."""
    order = pc.sort_indices(receivers).to_numpy()
    receivers = receivers[order].astype(np.int64)
    starts = np.flatnonzero(is_run_start(receivers))
    header = {key_col: receivers[starts]} | (
        {} if sender is None else {"sender": np.full(len(starts), sender)}
    )
    offsets = np.append(starts, len(order))
    return pa.table(
        header
        | {
            name: to_list_array(offsets, values[order])
            for name, values in payload.items()
        }
    )
