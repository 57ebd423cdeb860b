"""Recompression (Jeż, 2016) of word sequences, used to select an anchor symbol for each window of words.

Each round has two steps. Run compression replaces every run of equal symbols with one symbol. Pair compression
partitions the alphabet into left and right symbols, and replaces every adjacent left-right pair with one symbol.
A new symbol's name is a hash of its children, and one bit of the name determines its side, so all tasks agree on
both without sharing a dictionary.

Identical passages are therefore parsed identically, except near their boundaries. To track this exactly, each
symbol carries its *context*: the range of words it depends on. A symbol whose context lies inside a passage is an
*interior* symbol, and appears in every copy of that passage.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wastelens.llm.arrays import is_run_start
from wastelens.llm.words import combine_hashes

# Maximum fraction of a window that an anchor's context may span. Wider symbols would be shared by too few windows.
_CONTEXT_SHARE = 0.7
_LEVEL_BITS = 5
_WINDOWS_PER_BATCH = 32_768


class Symbols(NamedTuple):
    """A sequence of symbols, each with a context spanning word positions ``first`` to ``last`` inclusive.

    ``marks`` are hashes that combine the ``names`` with the neighbours that determined each symbol's boundaries.
    They are as consistent as the names, but far more selective.
    """

    names: np.ndarray
    marks: np.ndarray
    first: np.ndarray
    last: np.ndarray


def levels(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the word hashes as the initial symbols, followed by the result of each compression step."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, word_hashes, positions, positions)
    yield symbols
    for _ in range(2 ** (_LEVEL_BITS - 1) - 1):
        yield (symbols := _compress_runs(symbols, len(word_hashes)))
        yield (symbols := _compress_pairs(symbols, len(word_hashes)))


def anchors(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor of each window of words, indexed by start position.

    The anchor is the mark of the window's highest-level interior symbol within the context width limit. It depends
    only on the window's words, so equal windows have equal anchors. Adjacent windows usually share an anchor, so
    there are far fewer distinct anchors than windows.
    """
    starts = range(0, len(word_hashes) - window_size + 1, _WINDOWS_PER_BATCH)
    batches = [
        _find_anchors(
            word_hashes[start : start + _WINDOWS_PER_BATCH + window_size - 1],
            window_size,
        )
        for start in starts
    ]
    return np.concatenate([np.empty(0, np.uint64), *batches])


def _find_anchors(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    max_width = max(1, round(window_size * _CONTEXT_SHARE))
    # best_ranks[n, i] is the top rank among symbols whose context is words i to i + n. Rank by level, then by mark.
    best_ranks = np.zeros((window_size, len(word_hashes)), np.uint64)
    for level, symbols in enumerate(levels(word_hashes)):
        span = symbols.last - symbols.first
        eligible = np.flatnonzero(
            (span < max_width)
            & (symbols.first >= 0)
            & (symbols.last < len(word_hashes))
        )
        if not len(eligible):
            break
        ranks = symbols.marks[eligible] >> np.uint64(_LEVEL_BITS) | np.uint64(
            level << 64 - _LEVEL_BITS
        )
        np.maximum.at(
            best_ranks.ravel(),
            span[eligible].astype(np.int64) * len(word_hashes)
            + symbols.first[eligible],
            ranks,
        )
    window_max = best_ranks[0]
    for span in range(1, window_size):
        window_max = np.maximum(
            np.maximum(window_max[:-1], window_max[1:]), best_ranks[span, :-span]
        )
    return window_max


def _compress_runs(symbols: Symbols, num_words: int) -> Symbols:
    """Collapse each run of equal symbols. Its context includes both neighbours, which determine its boundaries."""
    starts = np.flatnonzero(is_run_start(symbols.names))
    ends = np.append(starts[1:], len(symbols.names))
    return _build_symbols_with_context(
        combine_hashes(symbols.names[starts], ends - starts),
        symbols,
        starts - 1,
        ends,
        num_words,
    )


def _compress_pairs(symbols: Symbols, num_words: int) -> Symbols:
    """Merge each adjacent left-right pair into one symbol.

    Paired or not, a left symbol's context includes the next symbol, and a right symbol's includes the previous one.
    """
    is_left = symbols.names >> np.uint64(63) == 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    names = symbols.names[starts]
    next_names = symbols.names.take(starts + 1, mode="clip")
    low = starts - ~is_left[starts]
    return _build_symbols_with_context(
        np.where(is_pair_start[starts], combine_hashes(names, next_names), names),
        symbols,
        low,
        low + 1,
        num_words,
    )


def _build_symbols_with_context(
    names: np.ndarray,
    prev_level: Symbols,
    low: np.ndarray,
    high: np.ndarray,
    num_words: int,
) -> Symbols:
    """Build symbols whose context spans ``prev_level[low]`` to ``prev_level[high]`` and may extend past the text."""
    marks = combine_hashes(
        prev_level.marks.take(low, mode="clip"),
        names,
        prev_level.marks.take(high, mode="clip"),
    )
    first = np.append(prev_level.first, np.int32(-1))[low]
    last = np.append(prev_level.last, np.int32(num_words))[high]
    return Symbols(names, marks, first, last)
