"""Deduplication of messages that the update feed sends more than once."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate on ``update_id``, no matter how late duplicates arrive. The state store holds only the IDs.

    Streaming deduplication has no partial aggregation, so a producer that keeps resending one message would
    overload a single task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    return updates.mapInArrow(_deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["update_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
