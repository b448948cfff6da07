"""Exact order statistics and top-k that stay distributed under skew.

Spark's ``median`` and ``mode`` aggregates buffer every value of a group in
one task. When one group holds a third of the rows (a hot state, a single
global median over a whole ledger) that task holds a third of the data. The
operators here avoid that:

* ``exact_median`` first counts the rows of each (group, value), then
  range-partitions these counts, so that neither a large group nor a
  frequent value gathers in one task, and keeps the values that reach the
  middle ranks.
* ``most_frequent`` counts (group, value) pairs with a partial aggregate,
  then keeps the largest count and the smallest value among ties with two
  more aggregates; no group is ever gathered whole.
* ``top_k_per_group`` ranks inside salted sub-groups first, so the final
  ranking per group sees at most ``k * salts`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import join_null_safe
from shopflow.session import checkpoint_dir


def _target_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def exact_median(df: DataFrame, group_cols: list[str], value: str, out: str = "median_value",
                 count_out: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group, as a double; nulls are ignored.

    The median is the middle value, or the mean of the two middle values
    for an even count. Groups with no value are absent. ``count_out`` adds
    the number of values per group.
    """
    keys = list(group_cols)
    names = [f"_key{i}" for i in range(len(keys))]
    counts = df.where(F.col(value).isNotNull()) \
        .groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(value).cast("double").alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_n")).withColumn("_keys", F.struct(F.lit(0), *names))
    counts = in_slices(counts, "_keys", ["_v"])
    ranked = sum_before(counts, "_keys", ["_v"], F.col("_n"), "_before")
    sizes = counts.groupBy("_keys").agg(F.sum("_n").alias("_size"))
    middle = ranked.join(sizes.withColumnRenamed("_keys", "_of"), F.col("_keys").eqNullSafe(F.col("_of")))
    low, high = F.floor((F.col("_size") + 1) / 2), F.ceil((F.col("_size") + 1) / 2)
    upto = F.col("_before") + F.col("_n")
    aggs = [((F.max(F.when((F.col("_before") < low) & (low <= upto), F.col("_v")))
              + F.max(F.when((F.col("_before") < high) & (high <= upto), F.col("_v")))) / 2).alias(out)]
    if count_out:
        aggs.append(F.first("_size").cast("bigint").alias(count_out))
    return middle.groupBy(*[F.col(n).alias(k) for n, k in zip(names, keys)]).agg(*aggs) if keys else \
        middle.groupBy("_keys").agg(*aggs).drop("_keys")


def most_frequent(df: DataFrame, group_cols: list[str], value: str, out: str = "mode_value") -> DataFrame:
    """Most frequent non-null ``value`` per group; the smallest wins ties."""
    keys = list(group_cols)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(*keys).agg(F.max("_c").alias("_best"))
    if not keys:
        counts = counts.withColumn("_g", F.lit(0))
        best = best.withColumn("_g", F.lit(0))
    top = join_null_safe(counts, best, keys or ["_g"]).where(F.col("_c") == F.col("_best"))
    return top.groupBy(*keys).agg(F.min(value).alias(out))


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    rank_col: str = "rank", salt_by: str | None = None, salts: int = 32) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order_cols``.

    The order must be total (end it with a unique column) so the result is
    deterministic. With ``salt_by`` the rows are first ranked inside
    ``salts`` hash sub-groups of each group; only the survivors meet in the
    final per-group ranking.
    """
    keys = list(group_cols)
    if salt_by:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts)))
        w_salt = Window.partitionBy(*keys, "_salt").orderBy(*order_cols)
        df = salted.withColumn("_sr", F.row_number().over(w_salt)).where(F.col("_sr") <= k) \
            .drop("_salt", "_sr")
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def in_slices(df: DataFrame, group: str, order_cols: list[str]) -> DataFrame:
    """The rows with ``slice``, a number that grows along (group, order) and splits large groups over many tasks.

    Slices come from range bounds sampled when the shuffle runs, so the rows
    are materialised once and every later use sees the same slices.
    """
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(_target_partitions(df), F.col(group), *[F.col(c) for c in order_cols]) \
        .withColumn("slice", F.spark_partition_id()).checkpoint(eager=True)


def sum_before(df: DataFrame, group: str, order_cols: list[str], value: Column, out: str) -> DataFrame:
    """Per row of ``in_slices``: the sum of ``value`` over earlier rows of its group.

    The order must be total within a group. Each slice of a group is summed on
    its own; the totals of the group's earlier slices (at most groups x slices
    rows) are added.
    """
    df = df.withColumn("_value", value)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(F.col(group).alias("_group"), F.col("slice").alias("_slice")).agg(F.sum("_value").alias("_total"))
    offsets = totals.withColumn("_offset", F.sum("_total").over(earlier.partitionBy("_group").orderBy("_slice")))
    local = F.sum("_value").over(earlier.partitionBy(group, "slice").orderBy(*order_cols))
    return df.withColumn("_local", local) \
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("slice") == F.col("_slice"))) \
        .withColumn(out, F.coalesce("_local", F.lit(0)) + F.coalesce("_offset", F.lit(0))) \
        .drop("_value", "_local", "_group", "_slice", "_total", "_offset")


def heavy_hitters(df: DataFrame, column: str, k: int, capacity: int = 20_000) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` with approximate counts, as ``_n``.

    One mergeable sketch of at most ``capacity`` counters finds them; a count is
    off by a few rows in ``capacity`` at most.
    """
    sketch = F.expr(f"approx_top_k(`{column}`, {k}, {capacity})")
    found = df.where(F.col(column).isNotNull()).agg(sketch.alias("_top"))
    return found.select(F.explode("_top").alias("_top")).select(F.col("_top.item").alias(column),
                                                               F.col("_top.count").alias("_n"))
