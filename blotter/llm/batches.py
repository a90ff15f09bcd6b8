"""Small helpers shared by the operators that read whole texts in Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize

#: Name of the stored row number that ``numbered`` adds.
ROW = "_row"


def by_size(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into (start, stop) runs of at most ``limit`` in total.

    An item above the limit gets a run of its own, so a task's working memory
    follows the larger of the limit and its longest text, not the batch.
    """
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def chunks_of(text: Column, size: int) -> Column:
    """Cut a text into an array of chunks of ``size`` code points, the last one shorter, in one pass."""
    # Possessive: a greedy match would nest a call at each change between short and long code points.
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}+"), F.lit(0))


def between(chunks: Column, size: int, start: Column, end: Column) -> Column:
    """A text from one position to another, taken from those of its ``chunks_of`` that hold it."""

    def part(k: Column) -> Column:
        begin = F.greatest(start - k * size, F.lit(0)).cast("int")
        return F.substring(F.get(chunks, k), begin + 1, F.least(end - k * size, F.lit(size)).cast("int") - begin)

    places = F.sequence((start / size).cast("int"), ((end - 1) / size).cast("int"))
    return F.when(end > start, F.array_join(F.transform(places, part), "")).otherwise("")


def runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indexes begin[0], begin[0] + 1, ... (size[0] of them), then those of begin[1], and so on."""
    return np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)


def set_aside(documents: DataFrame, *used: str) -> DataFrame:
    """Give the columns that an operator does not use neutral names, so that none clashes with its own.

    Columns keep their order: ``toDF(*documents.columns)`` gives the names back.
    """
    return documents.toDF(*(c if c in used else f"_other{i}" for i, c in enumerate(documents.columns)))


def numbered(rows: DataFrame) -> DataFrame:
    """Store ``rows`` once with a unique row number in column ``_row``.

    The numbers are read back from the stored copy, so they stay the same when
    a lost task runs again, and they tell repeated rows and NULL ids apart.
    """
    return materialize(rows.withColumn(ROW, F.monotonically_increasing_id()))
