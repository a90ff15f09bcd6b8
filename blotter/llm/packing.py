"""Best-fit packing of documents into training sequences of several lengths.

Training accepts a few sequence lengths. Longer sequences waste less padding
but cost more attention, so all lengths are chosen together: a new bin gets the
length whose cost per token is lowest for what it could still hold, later
pieces go to the open bin that they fill best, and in the end every bin shrinks
to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv_fields import let
from blotter.llm.batches import ROW, between, chunks_of, numbered

SEQUENCE_LENGTHS = (2048, 4096, 8192, 16384)
#: Length at which attention costs as much as everything else in a step.
ATTENTION_SPAN = 65536
#: Pieces packed together by one task; packing quality no longer gains beyond a few thousand.
BLOCK_PIECES = 4096

#: Characters of the chunks from which the pieces' texts are taken.
CHUNK = 2048
PLACED = "doc_id long, piece long, start long, size long, bin long, bin_length long, offset long"


def sequence_cost(length: int) -> float:
    """Relative cost of one sequence: linear work plus quadratic attention."""
    return length * (1 + length / ATTENTION_SPAN)


def _filled(sizes: Sequence[int], stop: int, room: int) -> int:
    """How much of ``room`` the largest fitting pieces among ``sizes[:stop]`` (ascending) fill."""
    used = 0
    while stop and room - used >= sizes[0]:
        stop = bisect_right(sizes, room - used, 0, stop) - 1
        used += sizes[stop]
    return used


def best_fit(sizes: Sequence[int], lengths: Sequence[int]) -> list[tuple[int, int, int]]:
    """Pack one block: (bin number, bin length, offset) for each size.

    Every size must be from 1 to the largest permitted length.
    """
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: (sizes[i], i))
    ascending = [sizes[i] for i in order]
    opened: list[tuple[int, int]] = []  # (free room, bin), ascending
    used: list[int] = []
    placed = [(0, 0)] * len(sizes)
    for at in range(len(order) - 1, -1, -1):
        size = ascending[at]
        fit = bisect_left(opened, (size, -1))
        if fit < len(opened):
            room, bin_no = opened.pop(fit)
        else:
            room = min(
                (n for n in lengths if n >= size),
                key=lambda n: sequence_cost(n) / (size + _filled(ascending, at, n - size)),
            )
            bin_no = len(used)
            used.append(0)
        placed[order[at]] = (bin_no, used[bin_no])
        used[bin_no] += size
        if room > size:
            insort(opened, (room - size, bin_no))
    final = [lengths[bisect_left(lengths, n)] for n in used]
    return [(b, final[b], offset) for b, offset in placed]


def pack(documents: DataFrame, lengths: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Place each document's tokens in bins: one row per piece.

    ``documents`` has ``doc_id`` and ``size`` (tokens). A document longer than
    the longest sequence is cut into full sequences and a remainder; nothing is
    dropped. Returns doc_id, piece (from 0), start (token in the document),
    size, bin, bin_length and offset (token in the bin). Rows without tokens
    (NULL, zero or less) have nothing to place and give no row; repeated rows
    and NULL ids are placed like any others.
    """
    longest = max(lengths)
    pieces = numbered(
        documents.select(F.col("doc_id").cast("long"), F.col("size").cast("long"))
        .where("size > 0")
        .select("doc_id", "size", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / longest))).alias("piece"))
        .select(
            "doc_id",
            F.col("piece").cast("long"),
            (F.col("piece") * longest).cast("long").alias("start"),
            F.least(F.lit(longest), F.col("size") - F.col("piece") * longest).cast("long").alias("size"),
        )
    )
    blocks = pieces.count() // BLOCK_PIECES + 1

    def place(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(ROW)
        bins = pd.DataFrame(
            best_fit(block["size"].tolist(), lengths), columns=["bin", "bin_length", "offset"], index=block.index
        )
        bins["bin"] += key[0] << 32
        return block[["doc_id", "piece", "start", "size"]].join(bins)

    return (
        pieces.withColumn("block", F.pmod(F.xxhash64(ROW), F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(place, PLACED)
    )


def byte_sizes(documents: DataFrame) -> DataFrame:
    """doc_id and size: the text's UTF-8 bytes (tokens of a byte-level model) and one end mark."""
    return documents.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents for a byte-level model."""
    return pack(byte_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet")))


def packed_texts(documents: DataFrame) -> DataFrame:
    """Pack documents for a character-level model and give each piece its text.

    A document's size is its characters and one end mark, which the last piece
    carries without text. In order of piece, a document's texts join to the
    whole. Returns the columns of ``pack`` and text. NULL and empty texts give
    one piece without text.
    """
    stored = numbered(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    placed = pack(stored.select(F.col(ROW).alias("doc_id"), (F.length("text") + 1).alias("size"))).withColumnRenamed("doc_id", ROW)
    columns = placed.columns[1:]
    pieces = placed.groupBy(ROW).agg(F.collect_list(F.struct(*columns)).alias("pieces"))

    def with_texts(chunks: Column) -> Column:
        def one(piece: Column) -> Column:
            end = piece["start"] + piece["size"]  # past the text's end there is only the end mark
            return F.struct(*(piece[c].alias(c) for c in columns), between(chunks, CHUNK, piece["start"], end).alias("text"))

        return F.transform("pieces", one)

    # A text is cut once for all its pieces.
    texts = let(chunks_of(F.col("text"), CHUNK), with_texts)
    return stored.join(pieces, ROW).select("doc_id", F.inline(texts))
