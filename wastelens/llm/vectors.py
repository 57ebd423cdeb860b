"""Column expressions on embeddings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are finite. NaN sorts above infinity in Spark."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < math.inf), F.lit(False)
    )
