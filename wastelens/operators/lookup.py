"""Joins between a large, possibly skewed DataFrame and a lookup table that grows with the data."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from wastelens.scratch import materialize
from wastelens.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.wastelens.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# A key is hot if it accounts for this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_SHARE = 0.001
# 16 Bloom filter bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

_ROW_OVERHEAD = 32
_SLOT_BYTES = 8
_SALT = "_salt"
_HASH = "_key_hash"
_BLOCK = "_bloom_block"
_MAY_MATCH = "_may_match"
_BLOOM_WORD_COLUMNS = tuple(f"_bloom_word_{i}" for i in range(8))
_BLOCK_BYTES = _ROW_OVERHEAD + _SLOT_BYTES * (1 + len(_BLOOM_WORD_COLUMNS))
_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")
_BLOOM_JOIN_TYPES = ("left_semi", "left_anti")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which has one or a few rows per join key.

    The table is materialized and its size estimated. If it fits in ``spark.wastelens.maxBroadcastBytes`` it is
    broadcast and ``rows`` is not shuffled. Otherwise both sides are shuffled, with hot keys salted across all tasks.
    A semi or anti join then shuffles only the rows that pass a Bloom filter on the keys, capped at the same size.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    table = materialize(table)
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    if size_in_bytes(table) <= limit:
        return rows.join(F.broadcast(table), list(keys), how)
    # The Bloom filter needs matching key types, because equal values of different types hash differently.
    if (
        how in _BLOOM_JOIN_TYPES
        and limit >= _BLOCK_BYTES
        and rows.select(*keys).dtypes == table.select(*keys).dtypes
    ):
        candidates_df, unmatched_df = _split_by_bloom_filter(rows, table, keys, limit)
        joined_df = _salted_join(candidates_df, table, keys, how)
        return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df
    return _salted_join(rows, table, keys, how)


def filter_to_key_range(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the min/max range of the integer ``key`` in ``table``, enabling Parquet data skipping."""
    return rows.filter(F.col(key).between(*table.agg(F.min(key), F.max(key)).first()))


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of the table with a full scan."""
    return table.agg(F.sum(row_bytes(table))).first()[0] or 0


def row_bytes(table: DataFrame) -> Column:
    """Return an expression that estimates the in-memory size of each row."""
    return sum(
        (_value_bytes(field) for field in table.schema),
        F.lit(_ROW_OVERHEAD).cast("bigint"),
    )


def _value_bytes(field: StructField) -> Column:
    value = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # A nested value takes at most one slot per two characters of its JSON representation.
        payload_bytes = F.octet_length(F.to_json(value)) * (_SLOT_BYTES // 2)
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + _SLOT_BYTES


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, without shuffling either.

    The Bloom filter is a broadcast table of blocks. Each key hashes to one block and sets one bit in each word.
    Capping the filter at ``limit`` bytes raises the false positive rate but never causes false negatives.
    """
    num_blocks = min(math.ceil(table.count() / KEYS_PER_BLOCK), limit // _BLOCK_BYTES)
    masks = {
        name: F.expr(f"shiftleft(1L, int(({_HASH} >> {6 * i}) & 63))")
        for i, name in enumerate(_BLOOM_WORD_COLUMNS)
    }

    def add_hash_and_block(df: DataFrame) -> DataFrame:
        return df.withColumn(_HASH, F.xxhash64(*keys)).withColumn(
            _BLOCK, F.pmod(F.xxhash64(_HASH), num_blocks)
        )

    word_aggs = (F.bit_or(mask).alias(name) for name, mask in masks.items())
    bloom_df = materialize(
        add_hash_and_block(table).repartition(_BLOCK).groupBy(_BLOCK).agg(*word_aggs)
    )
    all_bits_set = reduce(
        operator.and_,
        (F.col(name).bitwiseAND(mask) != 0 for name, mask in masks.items()),
    )
    probed_df = (
        add_hash_and_block(rows)
        .join(F.broadcast(bloom_df), _BLOCK, "left")
        .withColumn(_MAY_MATCH, F.coalesce(all_bits_set, F.lit(False)))
        .drop(_HASH, _BLOCK, *_BLOOM_WORD_COLUMNS)
    )
    return probed_df.filter(F.col(_MAY_MATCH)).drop(_MAY_MATCH), probed_df.filter(
        ~F.col(_MAY_MATCH)
    ).drop(_MAY_MATCH)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key, including null, with one salt value per shuffle partition."""
    num_salts = shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    # Salting by input partition id also spreads duplicate rows, and is stable across task retries.
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    replicated_df = table.withColumn(_SALT, all_salts).hint("merge")
    return (
        rows.withColumn(_SALT, row_salt)
        .join(replicated_df, [*keys, _SALT], how)
        .drop(_SALT)
    )
