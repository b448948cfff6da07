"""Revenue per product category, kept current while lines are corrected and products move.

What a load batch changes is worked out as additions and withdrawals. A line that is
corrected takes its old value from its old product. A product that moves takes all its
revenue, past lines included, out of one category and into another. Only lines and
products that a batch touches are looked up; each commit stores, in a folder that counts
once marked:

* ``items`` and ``moves``: the latest version of each touched line, and the category changes,
* ``products``: what each touched product gained or lost,
* ``changes``: what each category gained or lost per batch, and ``batches``, all its batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import join_null_safe
from shopflow.operators.current import as_known_by_batch, latest_rows
from shopflow.operators.merge import committed_tags, fresh_snapshot_path, mark_committed, snapshot_path

LINE = ["product_id", "quantity", "unit_price"]
#: Lines, lines with a revenue, that revenue, lines with a quantity, and their units.
SUMS = {"n_lines": "bigint", "n_valued": "bigint", "revenue": "decimal(38,2)", "n_counted": "bigint", "units": "bigint"}
_SUMS = ", ".join(f"{name} {kind}" for name, kind in SUMS.items())
TABLES = {
    "items": "item_id bigint, loaded_at timestamp, product_id bigint, quantity int, unit_price decimal(10,2)",
    "moves": "product_id bigint, category string, changed_at timestamp",
    "products": f"product_id bigint, {_SUMS}",
    "changes": f"batch_id bigint, category string, {_SUMS}",
    "batches": "batch_id bigint",
}


def stored(spark: SparkSession, state: str, table: str) -> DataFrame:
    """One of the ``TABLES`` over all finished commits."""
    folders = [snapshot_path(spark, state, tag) for tag in committed_tags(spark, state)]
    if not folders:
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(*[f"{folder}/{table}" for folder in folders])


def _total(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()])


def _signed(rows: DataFrame, sign: int, batch: str, *keys: str) -> DataFrame:
    return rows.select(*keys, F.col(batch).alias("batch_id"), *[(sign * F.col(c)).cast(kind).alias(c) for c, kind in SUMS.items()])


def line_deltas(versions: DataFrame, first: int) -> DataFrame:
    """What each product gains or loses per batch, from line versions that hold from ``batch_id`` to before ``until``.

    Versions from before the batch ``first`` are counted already and can only be withdrawn.
    """
    revenue = F.col("quantity") * F.col("unit_price")
    measures = {"n_lines": F.lit(1), "n_valued": revenue.isNotNull().cast("int"), "revenue": F.coalesce(revenue, F.lit(0)),
                "n_counted": F.col("quantity").isNotNull().cast("int"), "units": F.coalesce("quantity", F.lit(0))}
    lines = versions.withColumns(measures)
    return _total(_signed(lines.where(F.col("batch_id") >= first), 1, "batch_id", "product_id")
                  .union(_signed(lines.where("until IS NOT NULL"), -1, "until", "product_id")), "product_id", "batch_id")


def category_deltas(deltas: DataFrame, categories: DataFrame, first: int) -> DataFrame:
    """What each category gains or loses per batch, from what its products do and where they belong by batch."""
    by_batch = Window.partitionBy("product_id").orderBy("batch_id")
    points = deltas.withColumn("place", F.lit(None).cast("struct<category: string>")).unionByName(
        categories.select("product_id", "batch_id", F.struct("category").alias("place")), allowMissingColumns=True)
    points = points.groupBy("product_id", "batch_id").agg(
        F.max("place").alias("place"), *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in SUMS.items()]) \
        .withColumn("place", F.last("place", ignorenulls=True).over(by_batch)) \
        .withColumn("place_before", F.lag("place").over(by_batch))
    held = points.withColumns({c: F.sum(c).over(by_batch) for c in SUMS})
    before = points.withColumns({c: F.sum(c).over(by_batch) - F.col(c) for c in SUMS})
    moved = _signed(held.withColumn("category", F.col("place.category")), 1, "batch_id", "category") \
        .union(_signed(before.withColumn("category", F.col("place_before.category")), -1, "batch_id", "category"))
    total = _total(moved.where(F.col("batch_id") >= first), "batch_id", "category")
    return total.where(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in SUMS]))


def take_new_batches(spark: SparkSession, lines: DataFrame, moves: DataFrame, products: DataFrame, state: str) -> None:
    """Brings the totals up to date with all batches above the last one taken; without any it writes nothing."""
    done = committed_tags(spark, state)
    batches = lines.select("batch_id").union(moves.select("batch_id")).distinct()
    pending = sorted(r.batch_id for r in batches.collect() if not done or r.batch_id > done[-1])
    if not pending:
        return
    first, last = pending[0], pending[-1]
    before, new, out = F.lit(first - 1).alias("batch_id"), F.col("batch_id") >= first, fresh_snapshot_path(state, last)
    lines, moves = lines.where(new), moves.where(new)
    known = latest_rows(stored(spark, state, "items").join(lines.select("item_id").distinct(), "item_id", "left_semi"),
                        "item_id", "loaded_at")
    columns = ["item_id", "loaded_at", *LINE]
    versions = known.select(*columns, before).unionByName(lines.select(*columns, "batch_id"))
    sold = as_known_by_batch(versions, "item_id", "loaded_at", LINE) \
        .join(products.select("product_id"), "product_id", "left_semi")
    deltas = line_deltas(sold, first).checkpoint(eager=True)

    touched = deltas.select("product_id").union(moves.select("product_id")).distinct()
    held = _total(stored(spark, state, "products").join(touched, "product_id", "left_semi"), "product_id")
    listed = products.select("product_id", "category", F.lit("0001-01-01").cast("timestamp").alias("changed_at"), before)
    places = listed.unionByName(stored(spark, state, "moves").select("*", before)).unionByName(moves) \
        .join(touched, "product_id", "left_semi").join(products.select("product_id"), "product_id", "left_semi")
    changes = category_deltas(deltas.unionByName(held.select("*", before)),
                              as_known_by_batch(places, "product_id", "changed_at", ["category"]), first)

    latest_rows(versions.drop("batch_id"), "item_id", "loaded_at").write.parquet(f"{out}/items")
    moves.select("product_id", "category", "changed_at").write.parquet(f"{out}/moves")
    _total(deltas, "product_id").write.parquet(f"{out}/products")
    changes.write.parquet(f"{out}/changes")
    spark.createDataFrame([(b,) for b in pending], "batch_id bigint").write.parquet(f"{out}/batches")
    mark_committed(spark, out)


def totals_by_batch(spark: SparkSession, state: str) -> DataFrame:
    """Per batch and category with a line by then: revenue and units, null without a value."""
    changes = stored(spark, state, "changes")
    batches = sorted(r.batch_id for r in stored(spark, state, "batches").collect())
    grid = changes.select("category").distinct().withColumn("batch_id", F.explode(F.array(*[F.lit(b).cast("bigint") for b in batches])))
    by_batch = Window.partitionBy("category").orderBy("batch_id")
    so_far = join_null_safe(grid, changes, ["category", "batch_id"], "left") \
        .withColumns({c: F.sum(c).over(by_batch).cast(kind) for c, kind in SUMS.items()})
    return so_far.where("n_lines > 0").select("batch_id", "category", F.when(F.col("n_valued") > 0, F.col("revenue")).alias("revenue"),
                                              F.when(F.col("n_counted") > 0, F.col("units")).alias("units"))
