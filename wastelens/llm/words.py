"""Word splitting, dictionary encoding and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wastelens.llm.arrays import lengths_to_offsets, flatten_list_array

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. ``codes[bounds[i]:bounds[i + 1]]`` are the ``vocabulary`` indices for text ``i``.

    This lets per-word computations run once for each distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def expand(self, replacements: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its vocabulary entry's list, returning the flattened values and per-text offsets."""
        values, word_offsets = flatten_list_array(replacements.take(self.codes))
        return values, word_offsets[self.bounds]


def split_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Split texts on ASCII whitespace (space, and tab through carriage return). Null text is treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return dictionary_encode_words(pc.ascii_split_whitespace(texts.fill_null("")))


def dictionary_encode_words(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode the words in each list, dropping empty strings."""
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine equal-length columns of hashes or counts into one 64-bit hash per row. Column order matters."""
    result = columns[0].astype(np.uint64)
    for column in columns[1:]:
        result *= _GOLDEN_GAMMA
        result += column.astype(np.uint64, copy=False)
    result ^= result >> np.uint64(30)
    result *= _MIX_MULTIPLIER_1
    result ^= result >> np.uint64(27)
    result *= _MIX_MULTIPLIER_2
    result ^= result >> np.uint64(31)
    return result


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of each window of ``n`` consecutive hashes, indexed by start position."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    return combine_hashes(*(hashes[shift : shift + num_ngrams] for shift in range(n)))
