"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wastelens.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    split_text_batches,
)
from wastelens.llm.words import split_words

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORDS_REMEMBERED = 1_500_000
_MAX_CACHED_PARTS = 256
_WORDS_PER_CALL = 48
_SEPARATOR = "|"
_WORD_END = np.uint32(2**32 - 1)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of ``max_length`` tokens plus any remainder.

    Each row has ``doc_id``, ``start`` (the piece's token offset), ``length``, ``doc_tokens`` and ``ids``, packed
    as little-endian unsigned 32-bit integers. ``by_word`` is several times faster because it encodes each distinct
    word once. It produces the same ids if the tokenizer drops whitespace and never merges across it.

    Null or empty text produces only ``eos_id``. Null document ids are preserved, and each duplicate row produces
    its own pieces. Other columns are dropped. Empty input produces empty output.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast value across tasks, so the encoder's word cache persists too.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = (_WordEncoder if by_word else _TextEncoder)(
                Tokenizer.from_str(worker_state["definition"])
            )
        for batch in split_text_batches(batches):
            yield _split_into_pieces(
                batch["doc_id"],
                *worker_state["encoder"].encode(batch["text"]),
                eos_id,
                max_length,
            )

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


class _TextEncoder:
    """Encodes whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them."""
        return flatten_list_array(
            pa.array(
                [self._ids(text or "") for text in texts.to_pylist()], _ID_LIST_TYPE
            )
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class _WordEncoder(_TextEncoder):
    """Encodes texts word by word, using a bounded cache of previously encoded words."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        (self._separator,) = self._ids(_SEPARATOR)
        # Cache of (words, token ids), one part per batch. Concatenating the parts would double peak memory.
        self._known: list[tuple[pa.Array, pa.ListArray]] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self._known) > _MAX_CACHED_PARTS
            or sum(len(part) for part, _ in self._known) > _WORDS_REMEMBERED
        ):
            # Evict the newer half of the cache, since the older parts hold the most common words.
            del self._known[len(self._known) // 2 :]
        words = split_words(texts.cast(pa.string()))
        # Look up cached words in the batch vocabulary so that the hash table is built on the smaller side.
        matches = pc.index_in(
            pa.chunked_array([part for part, _ in self._known], pa.string()),
            words.vocabulary,
        )
        vocab_indices = [np.asarray(matches.drop_null())]
        encodings = []
        for part, ids in self._known:
            encodings.append(
                ids.filter(matches[: len(part)].is_valid().combine_chunks())
            )
            matches = matches[len(part) :]
        vocab_indices.append(
            np.delete(np.arange(len(words.vocabulary)), vocab_indices[0])
        )
        uncached_words = words.vocabulary.take(vocab_indices[1])
        encodings.append(
            self._encode_words(uncached_words.to_numpy(zero_copy_only=False))
        )
        if len(uncached_words):
            self._known.append((uncached_words, encodings[-1]))
        return words.expand(
            pa.concat_arrays(encodings).take(np.argsort(np.concatenate(vocab_indices)))
        )

    def _encode_words(self, words: np.ndarray) -> pa.ListArray:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate([np.empty(0, np.uint32), *map(self._together, batches)])
        word_ends = np.flatnonzero(ids == _WORD_END)
        return to_list_array(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )

    def _together(self, words: np.ndarray) -> np.ndarray:
        """Encode the words in one tokenizer call, terminating each word's ids with ``_WORD_END``.

        Falls back to one call per word if any word produces the separator token itself.
        """
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        is_separator = ids == self._separator
        if np.count_nonzero(is_separator) == len(words):
            return np.where(is_separator, _WORD_END, ids)
        return np.concatenate([np.append(self._ids(word), _WORD_END) for word in words])


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    eos_id: int,
    max_length: int,
) -> pa.RecordBatch:
    ids_with_eos = np.insert(ids, doc_offsets[1:], eos_id).astype("<u4", copy=False)
    token_counts = np.diff(doc_offsets) + 1
    piece_counts = -(-token_counts // max_length)
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
    byte_offsets = (lengths_to_offsets(lengths) * ID_BYTES).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(lengths),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
            ),
        }
    )
