"""Streaming order and line metrics with corrections, re-sends and late rows.

Each job reads a folder that receives the feed as files, in arrival order,
up to a total size per trigger, and keeps its keyed state and its result in
epoch-versioned snapshots under ``state_dir``; the streaming checkpoint
lives in ``state_dir/_checkpoint``. Stopping and starting again resumes
from the checkpoint without double counting, because a replayed epoch
rebuilds its snapshots from the snapshots of the epoch before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.merge import KeyedLog
from shopflow.streaming import latest_snapshot, previous_snapshot, write_snapshot

#: Bytes of files that one trigger takes, so that many small files don't make many triggers.
TRIGGER_BYTES = 256 << 20


def _arrivals(spark: SparkSession, schema: T.StructType, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """The stream of files in ``source_dir``, by total size per trigger unless a number of files is given."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", TRIGGER_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source_dir)


# ---------------------------------------------------------------- keyed latest-version state

def keyed_changes(batch: DataFrame, state_table: str, epoch: int, key: str, version: str,
                  payload: list[str], state_schema: T.StructType, retention_us: int | None = None,
                  compact_every: int = 8):
    """Compare a micro-batch with the keyed state; commit and return the changes.

    ``changes`` has, for every key whose row in this batch is newer than the
    stored one, the stored payload (``old_*``, null when the key is new) and
    the new payload. Exact repeats and rows older than the stored version
    change nothing. The state is a ``KeyedLog``: the lookup reads only the
    stored rows of this batch's keys, and the commit writes only the
    changes (tagged with the epoch, so a replayed epoch rebuilds the same
    commit). With ``retention_us``, a version that much later than the one before
    it doesn't replace it but counts anew, whether both are in this batch or the
    earlier one is stored; so compaction may drop rows older than that, which
    bounds the state. All of this is joins and aggregations, JVM-side.
    """
    from shopflow.operators.current import latest_rows
    from shopflow.operators.merge import KeyedLog

    log = KeyedLog(batch.sparkSession, state_table, key, version, state_schema, compact_every)
    rows = batch.select(key, version, *payload)
    if retention_us is None:
        incoming = latest_rows(rows, key, version).withColumn("_first", F.col(version)).cache()
    else:
        in_order = Window.partitionBy(key).orderBy(version)
        anew = F.coalesce(F.col(version) - F.lag(version).over(in_order) > retention_us, F.lit(False)).cast("int")
        spans = rows.where(F.col(key).isNotNull()).withColumn("_anew", anew) \
            .withColumn("_span", F.struct(key, F.sum("_anew").over(in_order).alias("n"))).drop("_anew")
        first = F.min(version).over(Window.partitionBy("_span"))
        incoming = latest_rows(spans.withColumn("_first", first), "_span", version).drop("_span").cache()
    stored = log.lookup(incoming.select(key), below=epoch) \
        .select(key, *[F.col(c).alias(f"old_{c}") for c in [version, *payload]])
    if retention_us is not None:
        replaces = F.col("_first") - F.col(f"old_{version}") <= retention_us
        joined = incoming.join(stored, key, "left")
        matched = joined.select(key, version, *payload, *[F.when(replaces, F.col(c)).alias(c) for c in stored.columns[1:]])
    else:
        matched = incoming.join(stored, key, "left").drop("_first")
    changes = matched.where(F.col(f"old_{version}").isNull() | (F.col(version) > F.col(f"old_{version}"))).persist()
    cutoff = None
    if retention_us is not None:
        newest = incoming.agg(F.max(version)).first()[0]
        cutoff = None if newest is None else newest - retention_us
    log.commit(epoch, changes.select(key, version, *payload), cutoff)
    incoming.unpersist()
    return changes


ORDER_STATE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("loaded_us", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("cents", T.LongType()),
])

TOTALS = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("status_count", T.LongType()),
    T.StructField("cents", T.LongType()),
    T.StructField("valued", T.LongType()),
])


def _status_totals_batch(state_dir: str, retention_us: int | None):
    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        keyed = batch.select("order_id", F.unix_micros("loaded_at").alias("loaded_us"), "status",
                             (F.col("total_amount") * 100).cast("bigint").alias("cents"))
        changes = keyed_changes(keyed, f"{state_dir}/orders", epoch, "order_id", "loaded_us",
                                ["status", "cents"], ORDER_STATE, retention_us)
        removed = changes.where(F.col("old_loaded_us").isNotNull()).select(
            F.col("old_status").alias("status"), F.lit(-1).cast("bigint").alias("status_count"),
            (-F.coalesce(F.col("old_cents"), F.lit(0))).alias("cents"),
            (-F.col("old_cents").isNotNull().cast("bigint")).alias("valued"))
        added = changes.select("status", F.lit(1).cast("bigint").alias("status_count"),
                               F.coalesce(F.col("cents"), F.lit(0)).alias("cents"),
                               F.col("cents").isNotNull().cast("bigint").alias("valued"))
        prev = previous_snapshot(spark, f"{state_dir}/totals", epoch, TOTALS)
        merged = prev.unionByName(removed).unionByName(added).groupBy("status").agg(
            F.sum("status_count").alias("status_count"), F.sum("cents").alias("cents"),
            F.sum("valued").alias("valued")).where(F.col("status_count") != 0)
        write_snapshot(merged.coalesce(1), f"{state_dir}/totals", epoch)
        changes.unpersist()
    return apply


def order_status_totals_stream(spark: SparkSession, source_dir: str, state_dir: str,
                               max_files_per_trigger: int | None = None, retention_days: int | None = None) -> None:
    """Run the order stream until every file in ``source_dir`` is processed.

    A later row of an order replaces its earlier one (moving the order
    between statuses); an exact repeat or an older row changes nothing.
    The latest version of every order is kept in a keyed state table next
    to the totals, both versioned by epoch. By default every order is
    remembered; with ``retention_days`` an order is forgotten once the
    newest ``loaded_at`` is that far past its last version, which bounds the
    state when corrections are known to arrive within that window.
    """
    from shopflow.sources.feeds import PURCHASE_ORDERS

    stream = _arrivals(spark, PURCHASE_ORDERS, source_dir, max_files_per_trigger)
    retention_us = retention_days * 86400 * 1_000_000 if retention_days else None
    query = (stream.writeStream.foreachBatch(_status_totals_batch(state_dir, retention_us))
             .option("checkpointLocation", f"{state_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def order_status_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current result of the order stream: count and order value per status."""
    totals = latest_snapshot(spark, f"{state_dir}/totals", TOTALS)
    revenue = F.when(F.col("valued") > 0, (F.col("cents").cast("decimal(22,0)") / 100)).cast("decimal(22,2)")
    return totals.select("status", "status_count", revenue.alias("total_revenue"))


# ---------------------------------------------------------------- line stream

LINE_STATE = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("loaded_us", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("cents", T.LongType()),
])

PRODUCT_TOTALS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("cents", T.LongType()),
    T.StructField("valued", T.LongType()),
])


def _product_units_batch(state_dir: str, retention_us: int):
    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        keyed = batch.select(
            "item_id", F.unix_micros("loaded_at").alias("loaded_us"), "product_id",
            F.col("quantity").cast("bigint").alias("quantity"),
            (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * 100).cast("bigint").alias("cents"))
        changes = keyed_changes(keyed, f"{state_dir}/items", epoch, "item_id", "loaded_us",
                                ["product_id", "quantity", "cents"], LINE_STATE, retention_us)
        removed = changes.where(F.col("old_product_id").isNotNull()).select(
            F.col("old_product_id").alias("product_id"), F.lit(-1).cast("bigint").alias("lines"),
            (-F.coalesce(F.col("old_quantity"), F.lit(0))).alias("units"),
            (-F.coalesce(F.col("old_cents"), F.lit(0))).alias("cents"),
            (-F.col("old_cents").isNotNull().cast("bigint")).alias("valued"))
        added = changes.where(F.col("product_id").isNotNull()).select(
            "product_id", F.lit(1).cast("bigint").alias("lines"),
            F.coalesce(F.col("quantity"), F.lit(0)).alias("units"),
            F.coalesce(F.col("cents"), F.lit(0)).alias("cents"),
            F.col("cents").isNotNull().cast("bigint").alias("valued"))
        prev = previous_snapshot(spark, f"{state_dir}/products", epoch, PRODUCT_TOTALS)
        merged = prev.unionByName(removed).unionByName(added).groupBy("product_id").agg(
            *[F.sum(c).alias(c) for c in ("lines", "units", "cents", "valued")]).where(F.col("lines") != 0)
        write_snapshot(merged, f"{state_dir}/products", epoch)
        changes.unpersist()
    return apply


def product_units_stream(spark: SparkSession, source_dir: str, state_dir: str, retention_days: int = 30,
                         max_files_per_trigger: int | None = None) -> None:
    """Run the order-line stream: units and gross revenue per product, latest version per item.

    Item state is dropped once the newest ``loaded_at`` seen is more than
    ``retention_days`` past the item's last version, so the state holds only
    recently loaded items. A re-send arriving later than that would be
    counted again: the retention must exceed the feed's longest re-send delay.
    """
    from shopflow.sources.feeds import ORDER_LINES

    stream = _arrivals(spark, ORDER_LINES, source_dir, max_files_per_trigger)
    retention_us = retention_days * 86400 * 1_000_000
    query = (stream.writeStream.foreachBatch(_product_units_batch(state_dir, retention_us))
             .option("checkpointLocation", f"{state_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def product_units(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current result of the line stream: lines, units and gross revenue per product."""
    totals = latest_snapshot(spark, f"{state_dir}/products", PRODUCT_TOTALS)
    revenue = F.when(F.col("valued") > 0, F.col("cents").cast("decimal(38,0)") / 100).cast("decimal(38,2)")
    return totals.select("product_id", "lines", "units", revenue.alias("revenue"))


# ---------------------------------------------------------------- daily windows with lateness

DAY_COUNTS = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("orders", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])
COUNTED = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("order_date", T.DateType())])
HIGH = T.StructType([T.StructField("max_date", T.DateType())])


def strict_running_max(df: DataFrame, ts_us: str, value: str, out: str, chunk_us: int = 60_000_000) -> DataFrame:
    """Max of ``value`` over rows with a strictly smaller ``ts_us``, without a global sort.

    Rows are cut into time chunks; a small per-chunk table gives the max
    of all earlier chunks, and a window inside each chunk adds the rows
    before it in the same chunk.
    """
    c = df.withColumn("_chunk", F.floor(F.col(ts_us) / F.lit(chunk_us)))
    per_chunk = c.groupBy("_chunk").agg(F.max(value).alias("_cmax"))
    w_prev = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_chunk.select("_chunk", F.max("_cmax").over(w_prev).alias("_before"))
    w_in = Window.partitionBy("_chunk").orderBy(F.col(ts_us)).rangeBetween(Window.unboundedPreceding, -1)
    inside = c.withColumn("_inside", F.max(value).over(w_in))
    return inside.join(before, "_chunk").withColumn(out, F.greatest("_before", "_inside")) \
        .drop("_chunk", "_before", "_inside")


def _daily_windows_batch(state_dir: str, lateness_days: int):
    counts_t, high_t = f"{state_dir}/day_counts", f"{state_dir}/high"
    late_t, closed_t = f"{state_dir}/late_rows", f"{state_dir}/closed_days"

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        counted = KeyedLog(spark, f"{state_dir}/counted", "order_id", "order_date", COUNTED)
        rows = batch.where(F.col("order_date").isNotNull()) \
            .select("order_id", "order_date", "loaded_at", F.unix_micros("loaded_at").alias("_us")).cache()
        base = previous_snapshot(spark, high_t, epoch, HIGH).first()
        base_date = base["max_date"] if base else None
        seen = strict_running_max(rows, "_us", "order_date", "_prior")
        prior = F.greatest(F.col("_prior"), F.lit(base_date).cast("date")) if base_date else F.col("_prior")
        marked = seen.withColumn("_wm", F.date_sub(prior, lateness_days)) \
            .withColumn("_late", F.coalesce(F.col("order_date") < F.col("_wm"), F.lit(False))).cache()
        late = marked.where("_late")
        on_time = marked.where(~F.col("_late"))
        first = on_time.groupBy("order_id").agg(F.min_by("order_date", "_us").alias("order_date"))
        known = counted.lookup(first.select("order_id"), below=epoch).select("order_id")
        fresh = first.join(known, "order_id", "left_anti").cache()
        step = fresh.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), F.lit(0).cast("bigint")
                                               .alias("late_rows")) \
            .unionByName(late.groupBy("order_date").agg(F.lit(0).cast("bigint").alias("orders"),
                                                         F.count(F.lit(1)).alias("late_rows")))
        prev_counts = previous_snapshot(spark, counts_t, epoch, DAY_COUNTS)
        counts = prev_counts.unionByName(step).groupBy("order_date").agg(
            F.sum("orders").cast("bigint").alias("orders"), F.sum("late_rows").cast("bigint").alias("late_rows"))
        high = rows.agg(F.max("order_date").alias("m")).first()["m"]
        new_high = max(d for d in (base_date, high) if d is not None) if (base_date or high) else None
        watermark = F.date_sub(F.lit(new_high), lateness_days) if new_high else None
        write_snapshot(late.select("order_id", "order_date", "loaded_at"), late_t, epoch)
        counted.commit(epoch, fresh)
        counts = counts.coalesce(1).cache()
        write_snapshot(counts, counts_t, epoch)
        if watermark is not None:
            # Days whose window closed in this trigger: their order counts are final.
            closing = counts.where(F.col("order_date") < watermark)
            if base_date is not None:
                closing = closing.where(F.col("order_date") >= F.date_sub(F.lit(base_date), lateness_days))
            write_snapshot(closing, closed_t, epoch)
        write_snapshot(spark.createDataFrame([(new_high,)], HIGH), high_t, epoch)
        counts.unpersist()
        fresh.unpersist()
        marked.unpersist()
        rows.unpersist()
    return apply


def daily_windows_stream(spark: SparkSession, source_dir: str, state_dir: str, lateness_days: int = 30,
                         max_files_per_trigger: int | None = None) -> None:
    """Run the daily order-count stream with a lateness bound of ``lateness_days``.

    The watermark at a row is the newest order date among rows that arrived
    strictly earlier, minus the lateness. Late rows go to a side table
    (``late_rows``) instead of being dropped silently; among the others
    only the first arrival of each order counts, however much later it is sent
    again and with whatever date; a trigger adds only its new orders to the list of
    counted ones. ``closed_days`` receives,
    in the trigger where a day's window closes, that day's final count.
    Files must arrive in ``loaded_at`` order, with rows of one ``loaded_at``
    value in one file, so that earlier triggers hold only earlier rows.
    """
    from shopflow.sources.feeds import PURCHASE_ORDERS

    stream = _arrivals(spark, PURCHASE_ORDERS, source_dir, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(_daily_windows_batch(state_dir, lateness_days))
             .option("checkpointLocation", f"{state_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def daily_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current daily counts: orders counted and late rows per order date."""
    return latest_snapshot(spark, f"{state_dir}/day_counts", DAY_COUNTS)


def closed_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """Days whose window has closed, each with the count written when it closed."""
    from shopflow.operators.merge import committed_tags, snapshot_path

    table = f"{state_dir}/closed_days"
    tags = committed_tags(spark, table)
    if not tags:
        return spark.createDataFrame([], DAY_COUNTS)
    return spark.read.schema(DAY_COUNTS).parquet(*[snapshot_path(spark, table, t) for t in tags])
