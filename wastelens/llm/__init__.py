"""Operators that prepare documents and embeddings for training language models.

Documents have the columns ``doc_id`` and ``text``; embeddings have ``vec_id`` and ``embedding``. All columns are
nullable and duplicate rows are allowed. Operators accept extra columns and either drop them or pass them through,
overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
