"""Exact top-k inner product search, score-at-a-time over an impact-ordered index (Anh and Moffat, 2006).

Vectors are quantised to integers. A *posting* is one non-zero component, its value is the *impact*, and a
*segment* holds the postings with the same dimension and impact. A search accumulates segments in descending order
of absolute impact. A vector's unprocessed components can change its score by at most their norm times the query
norm. A query terminates early once these bounds prune all but a few top-k candidates, which are then rescored
exactly.

The index is partitioned into shards and the queries into blocks. Each task searches one shard for one block.
"""

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wastelens.llm.arrays import to_matrix, is_run_start
from wastelens.llm.vectors import is_finite
from wastelens.operators.ranking import top_rows
from wastelens.scratch import materialize

SHARD_COMPONENTS = 1_000_000
BLOCK_QUERIES = 1024

# With squared norms below this limit, every inner product and its bounds fit in 64 bits.
_MAX_SQUARED_NORM = float(2**61)
_ACCUMULATORS_PER_BATCH = 2_000_000
# A query terminates early once at most this many candidates remain per requested result.
_RESCORED_PER_RESULT = 16
_TRIAL_QUERIES = 8
_PARTIAL_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["row", "query_id", "vec_id", "score"], pa.int64())
)


@dataclass(frozen=True)
class ImpactIndex:
    """A materialized table with one row per shard, plus the shard count, vector width and quantisation scale."""

    shards: DataFrame
    count: int
    width: int
    scale: float


def build_index(
    embeddings: DataFrame, scale: float, shard_components: int = SHARD_COMPONENTS
) -> ImpactIndex:
    """Build a sharded index, quantising each vector component ``x`` to ``floor(scale * x)``.

    A row is dropped if its id or vector is null, a component is null or non-finite, or its scores could overflow
    64 bits. Shorter vectors are zero-padded. Duplicate rows are indexed separately. Other columns are ignored,
    and empty input produces an empty index.
    """
    vectors = _quantise_embeddings(embeddings, scale)
    num_rows, width = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    num_shards = max(1, math.ceil(num_rows * width / shard_components))

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        shard = Shard.of(
            table["vec_id"].to_numpy(), to_matrix(table["vector"], width, np.int64)
        )
        return pa.table({"shard": table["shard"][:1], "content": [shard.to_bytes()]})

    grouped = vectors.withColumn("shard", _hash_partition_id(num_shards)).groupBy(
        "shard"
    )
    return ImpactIndex(
        materialize(grouped.applyInArrow(build_shard, "shard int, content binary")),
        num_shards,
        width,
        scale,
    )


def search(
    index: ImpactIndex, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries are filtered and quantised as in ``build_index``. Entries with the query's own id are excluded. Ranks
    start at 1, ties go to the smaller ``vec_id``, and each duplicate query row gets its own results.
    """
    vectors = _quantise_embeddings(queries, index.scale)
    num_blocks = max(1, math.ceil(vectors.count() / block_queries))
    width = index.width

    def search_shard(shard_table: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard_table) or not len(block):
            return _PARTIAL_RESULT_SCHEMA.empty_table()
        shard = Shard.from_bytes(shard_table["content"][0].as_py())
        ids = block["vec_id"].to_numpy()
        positions, match_ids, scores = shard.best(
            ids, to_matrix(block["vector"], width, np.int64), k
        )
        return pa.table(
            [block["row"].take(positions), ids[positions], match_ids, scores],
            _PARTIAL_RESULT_SCHEMA.names,
        )

    shard_groups = index.shards.withColumn(
        "block", _explode_partition_ids(num_blocks)
    ).groupBy("shard", "block")
    replicated_queries = vectors.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(index.count))
    schema = from_arrow_schema(_PARTIAL_RESULT_SCHEMA)
    shard_top_k = shard_groups.cogroup(
        replicated_queries.groupBy("shard", "block")
    ).applyInArrow(search_shard, schema)
    top_k = top_rows(shard_top_k, [F.desc("score"), F.col("vec_id")], k, ["row"])
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class Shard:
    """An index shard: vectors sorted by id, and their postings sorted by descending absolute impact.

    Segment ``s`` lists the vectors ``postings[bounds[s]:bounds[s + 1]]`` whose value in dimension
    ``dimensions[s]`` is ``impacts[s]``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Shard":
        """Build a shard's inverted index from integer vectors."""
        postings, dimensions = np.nonzero(vectors)
        impacts = vectors[postings, dimensions]
        order = np.lexsort([dimensions, impacts, -np.abs(impacts)])
        postings = postings[order]
        dimensions = dimensions[order]
        impacts = impacts[order]
        starts = np.flatnonzero(is_run_start(dimensions, impacts))
        return cls(
            ids,
            vectors,
            postings,
            dimensions[starts],
            impacts[starts],
            np.append(starts, len(postings)),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialise a shard written by ``to_bytes``."""
        return cls(
            **{
                name: values.astype(np.int64)
                for name, values in np.load(io.BytesIO(content)).items()
            }
        )

    def to_bytes(self) -> bytes:
        """Serialise the shard using the smallest dtype for each array, since it is sent to every query block."""
        buffer = io.BytesIO()
        dtypes = {
            name: _smallest_int_dtype(np.fabs(values).max(initial=0))
            for name, values in vars(self).items()
        }
        np.savez(
            buffer,
            **{
                name: values.astype(dtypes[name]) for name, values in vars(self).items()
            },
        )
        return buffer.getvalue()

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` matches per query as a three-row array: query position, vector id and score."""
        results = [np.empty((3, 0), np.int64)]
        batch_size = max(1, _ACCUMULATORS_PER_BATCH // max(len(self.ids), 1))
        for start in range(0, len(queries), batch_size):
            mask, _ = self.possible_members(
                query_ids[start : start + batch_size],
                queries[start : start + batch_size],
                k,
            )
            for position, candidates in enumerate(map(np.flatnonzero, mask.T), start):
                scores = self.vectors[candidates] @ queries[position]
                top_k = np.argsort(-scores, kind="stable")[:k]
                results.append(
                    np.stack(
                        [
                            np.full(len(top_k), position),
                            self.ids[candidates][top_k],
                            scores[top_k],
                        ]
                    )
                )
        return np.concatenate(results, axis=1)

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return a (vectors, queries) boolean mask of top-``k`` candidates and the number of postings read."""
        candidates = self.ids[:, None] != query_ids
        if len(self.ids) <= k * _RESCORED_PER_RESULT:
            return candidates, 0
        residual_sq_norms = np.square(self.vectors).sum(axis=1)
        query_norms = np.sqrt(np.square(queries).sum(axis=1))
        dtype = _smallest_int_dtype(
            2 * (math.sqrt(residual_sq_norms.max()) + 1) * (query_norms.max() + 1)
        )
        weights = queries.T.astype(dtype, order="C")
        scores = np.zeros(candidates.shape, dtype)
        active, postings_read = np.arange(len(queries)), 0

        # Try to prune each time the impacts halve, and after the last segment.
        tier_starts = np.flatnonzero(is_run_start(np.frexp(self.impacts)[1]))
        for tier in np.split(np.arange(len(self.impacts)), tier_starts[1:]):
            for segment in tier:
                postings = self.postings[postings_read : self.bounds[segment + 1]]
                impact = int(self.impacts[segment])
                scores[postings] += impact * weights[self.dimensions[segment]]
                residual_sq_norms[postings] -= impact * impact
                postings_read += len(postings)
            # Pruning costs more than scoring a tier, so defer it until one of the first few queries can terminate.
            sample = active[:_TRIAL_QUERIES]
            sample_candidates = _prune_candidates(
                scores[:, :_TRIAL_QUERIES],
                residual_sq_norms,
                query_norms[sample],
                candidates[:, sample],
                k,
            )
            if (
                residual_sq_norms.any()
                and sample_candidates.sum(axis=0).min() > k * _RESCORED_PER_RESULT
            ):
                continue
            remaining = _prune_candidates(
                scores, residual_sq_norms, query_norms[active], candidates[:, active], k
            )
            candidates[:, active] = remaining
            still_active = remaining.sum(axis=0) > k * _RESCORED_PER_RESULT
            if not still_active.any():
                break
            active = active[still_active]
            weights = weights.compress(still_active, axis=1)
            scores = scores.compress(still_active, axis=1)
        return candidates, postings_read


def _prune_candidates(
    scores: np.ndarray,
    residual_sq_norms: np.ndarray,
    query_norms: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> np.ndarray:
    """Prune candidates whose score upper bound (Cauchy-Schwarz) is below the ``k``-th largest lower bound."""
    # Scores are integers, so the margin can be rounded down after padding it for floating-point error.
    margin = np.outer(np.sqrt(residual_sq_norms) * (1 + 1e-12), query_norms).astype(
        scores.dtype
    )
    lower_bounds = np.where(candidates, scores - margin, np.iinfo(scores.dtype).min)
    return candidates & (scores + margin >= np.partition(lower_bounds, -k, axis=0)[-k])


def _smallest_int_dtype(magnitude: float) -> type:
    return next(
        (
            dtype
            for dtype in (np.int8, np.int16, np.int32)
            if magnitude < np.iinfo(dtype).max
        ),
        np.int64,
    )


def _quantise_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantise and materialize the valid embeddings, adding a unique ``row`` id to distinguish duplicates."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite("embedding")
        & (squared_norm < _MAX_SQUARED_NORM)
    )
    return materialize(
        embeddings.where(is_valid).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
        )
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
