"""Per-partition running sums, computed in read order.

This avoids the shuffle that a window function would need. Rows stay in the JVM and only the numeric
column is sent to Python. The same pass reports progress for long-running jobs.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

REPORT_EVERY = 100_000


class _ProgressAccumulatorParam(AccumulatorParam):
    def __init__(self, message: str) -> None:
        self._message, self._step = message, REPORT_EVERY

    def zero(self, _: int) -> int:
        return 0

    def addInPlace(self, total: int, more: int) -> int:
        if not total or total // self._step < (total + more) // self._step:
            log.info(self._message, total + more)
        return total + more


def progress_counter(spark: SparkSession, message: str) -> Accumulator:
    """Create a row count accumulator that logs ``message`` with its value as tasks finish.

    Rows from retried tasks are counted again.
    """
    return spark.sparkContext.accumulator(0, _ProgressAccumulatorParam(message))


def exclusive_running_sum(column: Column, progress: Accumulator) -> Column:
    """Sum a non-null column over the preceding rows in each partition.

    The number of rows processed is added to ``progress``.
    """

    @F.arrow_udf("bigint")
    def running_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = n_rows = 0
        for values in map(pa.Array.to_numpy, batches):
            yield pa.array(running_total + np.cumsum(values, dtype=np.int64) - values)
            running_total += values.sum(dtype=np.int64)
            n_rows += len(values)
        progress.add(n_rows)

    return running_sum.asNondeterministic()(column)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
