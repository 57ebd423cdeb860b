"""Ranks, running totals and percentages that never move a whole table or a skewed group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.measures import percent
from wastelens.scratch import materialize

_BLOCK = "_block"
_RANGE = "_range"


def top_rows(
    df: DataFrame, order: Sequence[Column], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows per ``by`` group, or overall, with their row number in ``position``.

    Spark applies the limit within each task before the shuffle, so a skewed group shuffles only its top rows.
    """
    candidates_df = df if by else df.orderBy(*order).limit(limit)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates_df.withColumn("position", position).filter(
        F.col("position") <= limit
    )


def with_percent(counts_df: DataFrame, count_col: str) -> DataFrame:
    """Add a ``percent`` column with each row's share of the ``count_col`` total."""
    counts_df = materialize(counts_df)
    return counts_df.withColumn(
        "percent", percent(F.col(count_col), grand_total(counts_df, count_col))
    )


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column as a scalar subquery. Materialize ``df`` first, as the subquery scans it again."""
    return df.agg(F.sum(column)).scalar()


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative sums of ``amounts``, sorted by ``order``, within ``by`` groups of any size.

    Each name in ``amounts`` adds two columns: ``<name>``, the sum up to and including the current row, and
    ``<name>_total``, the group total. Summing a literal 1 gives row numbers. ``order`` must not have ties.
    """
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn(_RANGE, F.spark_partition_id())
    )
    return running_totals_in_blocks(
        partitioned_df, F.col(_RANGE), order, amounts, by
    ).drop(_RANGE)


def running_totals_in_blocks(
    df: DataFrame,
    block: Column,
    order: Sequence[Column],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``running_totals`` for rows already bucketed into ascending blocks of bounded size.

    Each block is summed independently and then offset by the total of the preceding blocks. The only window that
    spans a whole group processes one row per block.
    """
    blocks_df = df.withColumn(_BLOCK, F.struct(*by, block.alias(_RANGE)))
    group_window = Window.partitionBy(*(F.col(_BLOCK)[name] for name in by)).orderBy(
        F.col(_BLOCK)[_RANGE]
    )
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        blocks_df.groupBy(_BLOCK)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            _BLOCK,
            *(
                F.sum(name).over(preceding_blocks).alias(f"_{name}_offset")
                for name in amounts
            ),
            *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in amounts),
        )
    )
    running_window = (
        Window.partitionBy(_BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window)
        + F.zeroifnull(F.col(f"_{name}_offset"))
        for name, amount in amounts.items()
    }
    return (
        blocks_df.join(offsets_df, _BLOCK)
        .withColumns(totals)
        .drop(_BLOCK, *(f"_{name}_offset" for name in amounts))
    )
