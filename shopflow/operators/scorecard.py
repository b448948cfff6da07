"""The data-quality scorecard of orders and lines, updated by each load batch.

A batch is compared with what is stored of earlier ones, never with their rows: how
many rows each key has, and how many rows wait for a parent that is still missing. So a
repeated key makes its older row fail too, and a parent that arrives late settles the
rows that waited for it. Each commit is a folder that counts once marked:

* ``keys``: rows per key, by table,
* ``waiting``: rows per missing parent, less those settled,
* ``scores``: failures that began and ended, by batch, table and rule,
* ``batches``: the batches taken, and how far in time their rows reach.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.merge import committed_tags, fresh_snapshot_path, mark_committed, snapshot_path
from shopflow.operators.quality import LINES_SPEC, ORDERS_SPEC, TableSpec, failed_rule_names

SPECS = [ORDERS_SPEC, LINES_SPEC]

TABLES = {
    "keys": "table_name string, key bigint, n bigint",
    "waiting": "table_name string, rule string, parent bigint, n bigint",
    "scores": "batch_id bigint, table_name string, rule string, new_failures bigint, resolved bigint",
    "batches": "batch_id bigint, loaded_until timestamp",
}


def stored(spark: SparkSession, state: str, table: str) -> DataFrame:
    """One of the ``TABLES`` over all finished commits."""
    folders = [snapshot_path(spark, state, tag) for tag in committed_tags(spark, state)]
    if not folders:
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(*[f"{folder}/{table}" for folder in folders])


def _score(rows: DataFrame, table: str, rule, new, resolved) -> DataFrame:
    return rows.select("batch_id", F.lit(table).alias("table_name"), rule.alias("rule"), new.cast("bigint").alias("new_failures"),
                       resolved.cast("bigint").alias("resolved"))


def row_scores(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that fail by themselves do so from their batch on."""
    failed = rows.select("batch_id", F.explode(failed_rule_names(rows, spec)).alias("rule"))
    return _score(failed.groupBy("batch_id", "rule").agg(F.count(F.lit(1)).alias("n")), spec.name, F.col("rule"), F.col("n"), F.lit(0))


def key_scores(counts: DataFrame, known: DataFrame, spec: TableSpec) -> DataFrame:
    """All rows of a key fail from its second one on, and those without a key at once."""
    earlier = F.sum("n").over(Window.partitionBy("key").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
    seen = counts.join(known.withColumnRenamed("n", "known"), "key", "left") \
        .withColumn("before", F.coalesce(earlier, F.lit(0)) + F.coalesce("known", F.lit(0)))
    failing = F.when(F.col("key").isNull(), F.col("n")).when(F.col("before") + F.col("n") < 2, 0) \
        .otherwise(F.col("n") + (F.col("before") == 1).cast("int"))
    return _score(seen.withColumn("failing", failing).groupBy("batch_id").agg(F.sum("failing").alias("n")), spec.name,
                  F.lit("primary_key"), F.col("n"), F.lit(0))


def reference_changes(children: DataFrame, waiting: DataFrame, parents: DataFrame, first: int) -> DataFrame:
    """Failures that begin and end: ``parent, batch_id, new_failures, resolved``; without a batch if they go on waiting.

    ``children`` are counts by ``parent`` and batch, ``waiting`` those of earlier batches, and
    ``parents`` tells the batch ``since`` when each parent is known.
    """
    rows = children.withColumn("new", F.lit(True)).unionByName(
        waiting.select("parent", F.lit(first - 1).cast("bigint").alias("batch_id"), "n", F.lit(False).alias("new")))
    late = rows.join(parents, "parent", "left").where(F.col("since").isNull() | ~F.col("new") | (F.col("since") > F.col("batch_id")))
    began = F.struct("batch_id", F.when(F.col("new"), F.col("n")).otherwise(0).alias("new_failures"), F.lit(0).cast("bigint").alias("resolved"))
    ended = F.struct(F.greatest("since", F.lit(first)).alias("batch_id"), F.lit(0).cast("bigint").alias("new_failures"), F.col("n").alias("resolved"))
    events = F.array_compact(F.array(F.when(F.col("new"), began), F.when(F.col("since").isNotNull(), ended)))
    return late.select("parent", F.inline(events))


def first_batch_reaching(time, ends: list[int], batches: list[int]):
    """The first of the ``batches`` whose end is at or after ``time``; ``ends`` ascend and reach every time, all in microseconds."""
    until, ids = np.array(ends), np.array(batches)

    @F.pandas_udf("bigint")
    def reached(times: pd.Series) -> pd.Series:
        return pd.Series(ids[np.searchsorted(until, times)])

    return reached(F.unix_micros(time))


def score_new_batches(spark: SparkSession, orders: DataFrame, lines: DataFrame, shoppers: DataFrame, products: DataFrame,
                      state: str) -> None:
    """Scores all batches above the last one taken, in one pass; without any it writes nothing."""
    done = stored(spark, state, "batches").agg(F.max("batch_id"), F.unix_micros(F.max("loaded_until"))).first()
    rows = {ORDERS_SPEC.name: orders, LINES_SPEC.name: lines}
    if done[0] is not None:
        rows = {name: df.where(F.col("batch_id") > done[0]) for name, df in rows.items()}
    ends = reduce(DataFrame.union, [df.groupBy("batch_id").agg(F.max("loaded_at").alias("end")) for df in rows.values()])
    latest = sorted(ends.groupBy("batch_id").agg(F.unix_micros(F.max("end"))).collect())
    if not latest:
        return
    first, last = latest[0][0], latest[-1][0]
    until = list(accumulate([done[1] or latest[0][1], *(end for _, end in latest)], max))[1:]
    out = fresh_snapshot_path(state, last)
    spark.createDataFrame([(b, end) for (b, _), end in zip(latest, until)], "batch_id bigint, end bigint") \
        .select("batch_id", F.timestamp_micros("end").alias("loaded_until")).write.parquet(f"{out}/batches")

    counts = {spec.name: rows[spec.name].groupBy(F.col(spec.key).alias("key"), "batch_id").agg(F.count(F.lit(1)).alias("n"))
              .checkpoint(eager=True) for spec in SPECS}
    known = {name: stored(spark, state, "keys").where(F.col("table_name") == name).groupBy("key").agg(F.sum("n").alias("n"))
             for name in rows}
    # A customer is known from the first batch whose rows reach the time of their first record.
    since = first_batch_reaching(F.col("seen"), until, [b for b, _ in latest])
    before = F.lit(first - 1).cast("bigint")
    parents = {
        "shoppers": shoppers.groupBy(F.col("customer_id").alias("parent")).agg(F.min("updated_at").alias("seen"))
        .where(F.unix_micros("seen") <= until[-1]).select("parent", since.alias("since")),
        "purchase_orders": counts[ORDERS_SPEC.name].select("key", "batch_id").union(known[ORDERS_SPEC.name].select("key", before))
        .groupBy(F.col("key").alias("parent")).agg(F.min("batch_id").alias("since")),
        "products": products.select(F.col("product_id").alias("parent"), before.alias("since")).distinct(),
    }
    scores, changes = [], []
    for spec in SPECS:
        df = rows[spec.name]
        scores += [row_scores(df, spec), key_scores(counts[spec.name], known[spec.name], spec)]
        for ref in spec.references:
            children = df.where(F.col(ref.column).isNotNull()).groupBy(F.col(ref.column).alias("parent"), "batch_id") \
                .agg(F.count(F.lit(1)).alias("n"))
            waiting = stored(spark, state, "waiting").where((F.col("table_name") == spec.name) & (F.col("rule") == ref.rule)) \
                .groupBy("parent").agg(F.sum("n").alias("n")).where("n > 0")
            changes.append(reference_changes(children, waiting, parents[ref.parent], first)
                           .select(F.lit(spec.name).alias("table_name"), F.lit(ref.rule).alias("rule"), "*"))
    changed = reduce(DataFrame.unionByName, changes).checkpoint(eager=True)
    scores.append(changed.groupBy("batch_id", "table_name", "rule").agg(
        F.sum("new_failures").alias("new_failures"), F.sum("resolved").alias("resolved")))
    reduce(DataFrame.unionByName, scores).where("new_failures > 0 OR resolved > 0").write.parquet(f"{out}/scores")
    changed.groupBy("table_name", "rule", "parent").agg(F.sum(F.col("new_failures") - F.col("resolved")).alias("n")) \
        .where("n != 0").write.parquet(f"{out}/waiting")
    reduce(DataFrame.unionByName, [c.groupBy("key").agg(F.sum("n").alias("n")).select(F.lit(name).alias("table_name"), "key", "n")
                                   for name, c in counts.items()]).write.parquet(f"{out}/keys")
    mark_committed(spark, out)


def scorecard(spark: SparkSession, state: str) -> DataFrame:
    """Failing rows after each batch, by table and rule, with how many failures began and ended in it."""
    scores = stored(spark, state, "scores")
    grid = stored(spark, state, "batches").select("batch_id").crossJoin(scores.select("table_name", "rule").distinct())
    failing = F.sum(F.col("new_failures") - F.col("resolved")).over(Window.partitionBy("table_name", "rule").orderBy("batch_id"))
    return grid.join(scores, ["batch_id", "table_name", "rule"], "left").fillna(0, ["new_failures", "resolved"]) \
        .select("batch_id", "table_name", "rule", failing.alias("failing_rows"), "new_failures", "resolved") \
        .where("failing_rows > 0 OR resolved > 0")
