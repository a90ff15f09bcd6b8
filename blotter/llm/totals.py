"""Sums of numpy arrays over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partial sums that are added in one task, so that the driver gets one for each so many input tasks.
ADDED_TOGETHER = 256


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, one after another, and the length of each list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def total(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray) -> np.ndarray:
    """Add up ``part(batch)`` over all batches of ``rows``, starting from ``zero``.

    All sums have the shape and type of ``zero``. They are added in the order of
    the input's partitions, so a repeated task gives the same digits.
    """
    kind, shape = zero.dtype, zero.shape

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = zero.copy()
        for batch in batches:
            found += part(batch)
        yield pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()], "found": [found.tobytes()]})

    def added(sums: pd.DataFrame) -> pd.DataFrame:
        sums = sums.sort_values("task")
        found = zero.copy()
        for one in sums["found"]:
            found += np.frombuffer(one, kind).reshape(shape)
        return pd.DataFrame({"task": sums["task"].iloc[:1], "found": [found.tobytes()]})

    schema = "task long, found binary"
    sums = rows.mapInArrow(in_task, schema).groupBy(F.floor(F.col("task") / ADDED_TOGETHER)).applyInPandas(added, schema)
    return sum((np.frombuffer(r.found, kind).reshape(shape) for r in sorted(sums.collect())), zero)
