"""Adding up per-task statistic vectors.

Distributed trainers emit one vector of partial sums per task; Spark adds them in a
tree-shaped aggregate, so the driver receives a single vector whatever the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_partials(partial: DataFrame, column: str) -> np.ndarray:
    """Element-wise sum of the array column ``column`` over all rows of ``partial``."""
    return partial.select(Summarizer.sum(array_to_vector(F.col(column))).alias("s")).first()["s"].toArray()


def add_up(sums: RDD, add: Callable):
    """Reduce small sums to one without a shuffle: partitions are grouped into at most one task per core.

    Iterative trainers call this at every step, where a further stage would take longer than the sums themselves.
    """
    return sums.coalesce(sums.context.defaultParallelism).reduce(add)


def add_up_large(sums: RDD, add: Callable):
    """``add_up`` for sums of a megabyte or so, repeated over many steps: tasks combine theirs first, so the driver gets one."""
    parts = sums.coalesce(sums.context.defaultParallelism)
    if parts.getNumPartitions() == 1:
        return parts.reduce(add)

    def combined(part):
        first = next(part, None)
        return [] if first is None else [reduce(add, part, first)]

    joined = parts.mapPartitions(combined).coalesce(1, shuffle=True)
    total = joined.reduce(add)
    joined._jrdd.rdd().cleanShuffleDependencies(False)
    return total
