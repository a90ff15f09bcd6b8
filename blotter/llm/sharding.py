"""Shards of equal size that keep linked documents together.

Balanced label propagation: every document starts in a shard given by its hash
and then moves, round by round, to the shard where most of its group lies. A
quota for each shard limits how many may enter, so sizes stay close; a last
step moves the few documents above a shard's share into shards below theirs,
after which sizes differ by one document at most. Everything runs in Spark's
own joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.batches import ROW, numbered
from blotter.session import materialize

SHARDS = 8
ROUNDS = 6
#: Documents that a shard may hold above its share while documents still move.
SLACK = 0.1
#: Rows numbered together by one task.
RUN_ROWS = 20_000


def _propagate(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Move rows towards their group's main shard; adds ``members``, the size of the group."""
    room = total / shards * (1 + SLACK)
    for round_no in range(ROUNDS):
        here = rows.groupBy("group", "shard").count()
        main = here.groupBy("group").agg(
            F.max(F.struct("count", F.pmod(F.xxhash64("group", "shard"), F.lit(1 << 30)), "shard"))["shard"].alias("wish"),
            F.sum("count").alias("members"),
        )
        wishes = rows.drop("members").join(main, "group")
        # Groups too large to enter a shard whole go row by row into what the others leave free.
        large = (F.col("members") > room / 4).alias("large")
        moves = wishes.groupBy("shard", "wish", large).count().collect()  # 2 x shards x shards rows at most
        free, coming = [room] * shards, {False: [0] * shards, True: [0] * shards}
        for m in moves:
            if m["shard"] == m["wish"]:
                free[m["wish"]] -= m["count"]
            else:
                coming[m["large"]][m["wish"]] += m["count"]
        if not sum(coming[False]) + sum(coming[True]):
            return materialize(wishes.drop("wish"))
        shares = {}
        for kind in (False, True):
            shares[kind] = [min(1.0, max(0.0, f) / c) if c else 0.0 for f, c in zip(free, coming[kind])]
            free = [f - c for f, c in zip(free, coming[kind])]
        small_quota, large_quota = (F.array(*map(F.lit, shares[kind])) for kind in (False, True))
        quota = F.when(large, large_quota).otherwise(small_quota)
        alone = F.when(large, F.col(ROW)).otherwise(F.lit(0))
        draw = F.pmod(F.xxhash64("group", alone, F.lit(round_no)), F.lit(1 << 20)) / (1 << 20)
        enters = (F.col("wish") != F.col("shard")) & (draw < F.get(quota, F.col("wish")))
        rows = materialize(wishes.withColumn("shard", F.when(enters, F.col("wish")).otherwise(F.col("shard"))).drop("wish"))
    return rows


def _number(rows: DataFrame, total: int) -> DataFrame:
    """Add ``slot``: a gapless number from 0 in each shard, with groups together and single rows last.

    Rows are numbered in many runs, and each run starts where the ones before
    it end. Groups larger than a run are spread over several. The last rows of
    a shard are those that may have to leave it, so groups stay whole.
    """
    runs = total // RUN_ROWS + 1
    part = F.when(F.col("members") > RUN_ROWS, F.pmod(F.col(ROW), F.ceil(F.col("members") / RUN_ROWS))).otherwise(F.lit(0))
    rows = rows.withColumn("run", F.pmod(F.xxhash64("group", part), F.lit(runs)) + F.when(F.col("members") == 1, runs).otherwise(0))
    sizes = rows.groupBy("shard", "run").count()
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("group", ROW)) - 1
    return rows.withColumn("place", place).join(begins, ["shard", "run"]).withColumn("slot", F.col("begin") + F.col("place"))


def _level(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Move rows above their shard's share to free slots of the others, so that counts differ by one at most."""
    sizes = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    sizes = [sizes.get(s, 0) for s in range(shards)]
    larger = sorted(range(shards), key=lambda s: -sizes[s])[: total % shards]
    share = [total // shards + (s in larger) for s in range(shards)]
    above, free, moved_before = 0, 0, []
    target = slot = F.lit(None)
    for s in range(shards):
        moved_before.append(above)
        above += max(0, sizes[s] - share[s])
    index = F.get(F.array(*(F.lit(m - n) for m, n in zip(moved_before, share))), F.col("shard")) + F.col("slot")
    for s in range(shards):
        if sizes[s] < share[s]:
            inside = (index >= free) & (index < free + share[s] - sizes[s])
            target = F.when(inside, F.lit(s)).otherwise(target)
            slot = F.when(inside, index - free + sizes[s]).otherwise(slot)
            free += share[s] - sizes[s]
    over = F.col("slot") >= F.get(F.array(*(F.lit(n) for n in share)), F.col("shard"))
    return rows.select(
        *(F.col(c) for c in rows.columns if c not in ("shard", "slot")),
        F.when(over, target).otherwise(F.col("shard")).cast("int").alias("shard"),
        F.when(over, slot).otherwise(F.col("slot")).cast("long").alias("slot"),
    )


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in the shard) to rows with a column ``group``.

    Rows of equal ``group`` are linked; a NULL group is a group too. Shards'
    counts differ by one at most. An empty table gives an empty result.
    """
    start = F.pmod(F.xxhash64(ROW), F.lit(shards)).cast("int")
    rows = numbered(documents).withColumn("shard", start).withColumn("group", F.coalesce("group", F.lit(0)))
    total = rows.count()
    placed = materialize(_number(_propagate(rows, total, shards), total))
    return _level(placed, total, shards)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard all documents, equal texts together where sizes allow."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
