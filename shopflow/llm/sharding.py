"""Balanced shards of a corpus, with equal texts always in one shard."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, ready, stored

#: Groups into which texts are hashed. A group stays whole; the driver holds one size and count for each.
GROUPS = 1 << 16
ROW_BITS = 33  # of monotonically_increasing_id: the row within its partition


def _reach(sums: np.ndarray, start: int, capacity: int) -> int:
    """The last end of a shard that begins at ``start`` and holds at most ``capacity``."""
    return int(np.searchsorted(sums, sums[start] + capacity, side="right")) - 1


def _fits(sums: np.ndarray, shards: int, capacity: int) -> bool:
    end = 0
    for _ in range(shards):
        end = _reach(sums, end, capacity)
    return end == len(sums) - 1


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each shard begins so that the largest of the contiguous shards is as small as possible.

    The smallest capacity is found by bisection, each time filling shard after
    shard up to it. Within that capacity, cuts go as near as they can to an even
    share of what is left, so that one huge group doesn't leave shards empty.
    """
    sums = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = int(max(sizes, default=0)), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(sums, shards, middle) else (middle + 1, high)
    earliest = [len(sums) - 1]  # where the last shard may end, and so on backwards
    for _ in range(shards - 1):
        earliest.insert(0, int(np.searchsorted(sums, sums[earliest[0]] - low, side="left")))
    cuts = [0]
    for shard in range(1, shards):
        share = sums[cuts[-1]] + (sums[-1] - sums[cuts[-1]]) / (shards - shard + 1)
        nearest = int(np.searchsorted(sums, share))
        if nearest and share - sums[nearest - 1] < sums[min(nearest, len(sums) - 1)] - share:
            nearest -= 1
        one_group = int(np.searchsorted(sums, sums[cuts[-1]], side="right"))
        cuts.append(min(max(nearest, earliest[shard - 1], one_group), _reach(sums, cuts[-1], low)))
    return cuts


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Puts every row of ``docs`` into a shard, with near equal bytes per shard.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus one), ``text_crc32,
    shard`` (from 0) and ``slot``, the row's place in its shard without gaps. Equal
    texts share a shard; a null text counts as empty.

    Rows are ordered by groups of hashed texts and then by ``doc_id``, so many
    copies of one text spread over tasks. Places come from row counts per
    partition; no task numbers a whole shard.
    """
    spark = ready(docs)
    text = F.coalesce("text", F.lit(""))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"))
        .repartitionByRange(parts, "group", "doc_id").sortWithinPartitions("group", "doc_id")
        .withColumn("place", F.monotonically_increasing_id()))
    groups = rows.groupBy("group").agg(F.sum("size"), F.count(F.lit(1))).collect()
    sizes, counts = np.zeros(GROUPS, np.int64), np.zeros(GROUPS, np.int64)
    for group, size, count in groups:
        sizes[group], counts[group] = size, count
    begins = minimax_cuts(sizes, shards)
    before = np.concatenate([[0], np.cumsum(counts)])
    part = F.shiftright("place", ROW_BITS)
    held = sorted(rows.groupBy(part.cast("int").alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    starts = np.cumsum([0, *(r.n for r in held)])
    first = spark.createDataFrame([(r.part, int(n)) for r, n in zip(held, starts)], "part int, rows_before long")
    shard = sum((F.when(F.col("group") >= b, 1).otherwise(0) for b in begins[1:]), F.lit(0))
    shard_start = F.element_at(F.array(*[F.lit(int(before[b])) for b in begins]), F.col("shard") + 1)
    row = F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return rows.withColumns({"part": part.cast("int"), "shard": shard}).join(F.broadcast(first), "part") \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("rows_before") + row - shard_start).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in eight shards of near equal bytes."""
    return shard_by_bytes(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
