"""All-or-nothing posting of orders against product stock, as set-based Spark jobs.

Orders are posted one at a time in ascending (batch_id, order_id). An order
is accepted with all its lines only when it passes its own rules and, for
every product on it, its summed quantity fits into the stock left after all
earlier *accepted* orders; a refused order changes nothing.

Read literally that is a sequential loop. It is computed here without one:

* Fewer earlier acceptances leave more stock. So an order that fits even if
  every open order before it is accepted is surely accepted, and one that
  doesn't fit even if only the surely accepted ones are is surely refused.
* A round goes through the open demand for each product in posting sequence, with the
  least and the most stock that may be taken by then, and then puts the verdicts on each
  order's products together. The first open order is always decided, and usually many more are.
* An order of which only one product is in doubt is accepted exactly if it fits there.
  So long chains of such orders are settled at once, and few rounds are needed.
* Later orders never affect earlier ones. So a long sequence is cut into blocks, and
  each round takes in the next one: orders far behind the first open one can't be
  decided yet and cost nothing until their turn.
* What the accepted orders took before each row that is still open is kept
  with the row, so the next round reads open, new and just accepted orders only.
* Only products whose total demand exceeds their stock can refuse an
  order, so the rounds run on those products' rows alone.
* An order may be tried in several batches until one posts it. A later try is
  accepted only once the earlier ones are refused, and void once one is accepted.

The rows of a product are streamed, never held together. Those of a product on a large
share of all lines are split along the sequence, and a small table of totals tells
what may be taken before each part. Each round is written once, and a restarted job
continues after the last finished one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import ORDER_STATUSES
from shopflow.operators.merge import committed_tags, snapshot_path, write_snapshot
from shopflow.session import checkpoint_dir, ship_package, work_dir

#: The posting sequence is cut into so many blocks at most, and into fewer if they would have less rows than this.
MOST_BLOCKS, BLOCK_ROWS = 4, 5_000_000
#: Parts of a block, one task each for a product with more than ``PRODUCT_ROWS`` rows.
BLOCK_PARTS, PRODUCT_ROWS = 16, 500_000


@dataclass
class PostingInput:
    orders: DataFrame     # current orders: order_id, batch_id, customer_id, order_date, status, total_amount
    lines: DataFrame      # current lines: order_id, product_id, quantity, unit_price, discount_pct;
                          # with a batch_id if orders may be tried in several batches, each with lines of its own
    customers: DataFrame  # known customer ids: customer_id
    products: DataFrame   # product_id, stock_qty

    @property
    def line_keys(self) -> list[str]:
        return ["order_id", "batch_id"] if "batch_id" in self.lines.columns else ["order_id"]


@dataclass
class PostingResult:
    decisions: DataFrame  # order_id, batch_id, posted, rules (array of broken rules; empty when posted)
    stock: DataFrame      # product_id, stock_before, units_posted, stock_after
    rounds: int


def order_rule_checks(inp: PostingInput) -> DataFrame:
    """Per order: the rules it breaks on its own (header and lines), without stock."""
    known = inp.customers.select(F.col("customer_id").alias("_known")).distinct()
    product_ids = inp.products.select(F.col("product_id").alias("_pid")).distinct()
    o = inp.orders.join(known, F.col("customer_id") == F.col("_known"), "left")
    statuses = F.col("status").isin(*ORDER_STATUSES)
    header_rules = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit("customer_ref")),
        F.when(~F.coalesce(statuses, F.lit(False)), F.lit("status")),
        F.when(F.col("order_date").isNull() | F.col("total_amount").isNull(), F.lit("not_null")),
        F.when(F.coalesce(F.col("total_amount") < 0, F.lit(False)), F.lit("total_amount"))))
    headers = o.select("order_id", "batch_id", header_rules.alias("_hrules"))
    ln = inp.lines.select(*inp.line_keys, "product_id", "quantity", "unit_price", "discount_pct") \
        .join(product_ids, F.col("product_id") == F.col("_pid"), "left")
    line_rules = F.array_compact(F.array(
        F.when(F.col("_pid").isNull(), F.lit("line_product_ref")),
        F.when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("line_quantity")),
        F.when(~F.coalesce(F.col("unit_price") > 0, F.lit(False)), F.lit("line_unit_price")),
        F.when(~F.coalesce(F.col("discount_pct").between(0, 100), F.lit(True)), F.lit("line_discount"))))
    per_order = ln.select(*inp.line_keys, F.explode(line_rules).alias("_r")).groupBy(*inp.line_keys) \
        .agg(F.array_sort(F.collect_set("_r")).alias("_lrules"))
    joined = headers.join(per_order, inp.line_keys, "left")
    rules = F.array_union(F.col("_hrules"), F.coalesce(F.col("_lrules"), F.array().cast("array<string>")))
    return joined.select("order_id", "batch_id", rules.alias("rules"))


def _demand(inp: PostingInput, valid: DataFrame) -> DataFrame:
    """(order, product) demand of rule-passing orders, with batch and stock."""
    lines = inp.lines.select(*inp.line_keys, "product_id", "quantity") \
        .join(valid.select("order_id", "batch_id"), inp.line_keys, "inner")
    per = lines.groupBy("order_id", "batch_id", "product_id").agg(F.sum("quantity").alias("qty"))
    stock = inp.products.select("product_id", F.coalesce(F.col("stock_qty"), F.lit(0)).cast("bigint").alias("stock"))
    return per.join(stock, "product_id", "inner")


SEQUENCE = ["batch_id", "order_id"]


#: Whether a row fits into the stock left: surely not, perhaps, or surely.
NO, PERHAPS, YES = -1, 0, 1


def _judge(batches):
    """Task body: ``fit`` of each open row, from rows sorted by product, part and posting sequence.

    Between ``least`` and ``most`` units were taken by open rows before. Accepted rows
    add to ``taken`` and are left out.
    """
    product = part = object()
    used = least = most = 0
    for batch in batches:
        names = ["product_id", "part", "qty", "stock", "taken", "accepted", "alone", "used_before", "wanted_before"]
        keep, takens, fits = [], [], []
        for p, at, qty, stock, taken, accepted, alone, used_before, wanted_before in zip(*[batch[c].to_pylist() for c in names]):
            if p != product or at != part:
                product, part, used, least, most = p, at, used_before, 0, wanted_before
            keep.append(not accepted)
            if accepted:
                used += qty
                continue
            taken += used
            takens.append(taken)
            if taken + least + qty > stock:
                fits.append(NO)
                continue
            fits.append(YES if taken + most + qty <= stock else PERHAPS)
            if alone:
                # It is refused only if more than stock - qty is taken already.
                least = min(least + qty, stock - qty + 1 - taken) if fits[-1] == PERHAPS else least + qty
            most += qty
        rows = batch.filter(pa.array(keep, pa.bool_())).drop_columns(["taken", "accepted", "alone", "used_before", "wanted_before"])
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(takens, pa.int64()), pa.array(fits, pa.int32())],
                                         names=[*rows.schema.names, "taken", "fit"])


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Adds what accepted and open rows of the product's earlier parts want; zero for products of one part."""
    earlier = Window.partitionBy("product_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.when(F.col("accepted"), 0).otherwise(F.col("qty"))
    totals = rows.where("part >= 0 AND product_id IS NOT NULL").groupBy("product_id", "part") \
        .agg(F.sum(F.col("qty") - wanted).alias("_used"), F.sum(wanted).alias("_wanted"))
    offsets = totals.select("product_id", "part", F.sum("_used").over(earlier).alias("used_before"),
                            F.sum("_wanted").over(earlier).alias("wanted_before"))
    return rows.join(F.broadcast(offsets), ["product_id", "part"], "left").fillna(0, ["used_before", "wanted_before"])


def write_round(rows: DataFrame, rounds_dir: str, number: int, in_parts: bool = True) -> None:
    """Writes open demand rows with whether their order is surely ``accepted`` and whether it is still ``open``.

    ``rows`` also has the rows accepted in the round before. ``taken`` is the stock that
    accepted orders of earlier rounds used before the row. ``alone`` tells that the order is
    accepted exactly if this row fits. ``in_parts`` tells that some products are split into parts.
    """
    ship_package(rows.sparkSession)
    rows = _with_offsets(rows) if in_parts else rows.withColumns({"used_before": F.lit(0), "wanted_before": F.lit(0)})
    kept = [c for c in rows.columns if c not in ("taken", "accepted", "alone", "used_before", "wanted_before")]
    judged = rows.repartition("product_id", "part").sortWithinPartitions("product_id", "part", *SEQUENCE) \
        .mapInArrow(_judge, ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept) + ", taken bigint, fit int")
    order, one_try = Window.partitionBy("order_id"), Window.partitionBy("order_id", "batch_id")
    # One shuffle by order serves the windows over an order and those over one of its tries.
    decided = judged.repartition("order_id") \
        .withColumns({"_worst": F.min("fit").over(one_try), "_doubts": F.count_if(F.col("fit") == PERHAPS).over(one_try)}) \
        .withColumn("_next", F.min(F.when(F.col("_worst") > NO, F.col("batch_id"))).over(order)) \
        .withColumn("_is_next", F.coalesce(F.col("batch_id") == F.col("_next"), F.lit(False))) \
        .withColumn("accepted", F.col("_is_next") & (F.col("_worst") == YES)) \
        .withColumn("open", (F.col("_worst") > NO) & ~F.bool_or("accepted").over(order)) \
        .withColumn("alone", F.col("_is_next") & (F.col("_doubts") == (F.col("fit") == PERHAPS).cast("int")))
    write_snapshot(decided.drop("fit", "_worst", "_doubts", "_next", "_is_next"), rounds_dir, number)


def _contended(demand: DataFrame, valid: DataFrame, several_tries: bool) -> DataFrame:
    """Demand rows of products whose total valid demand exceeds their stock.

    Any other product can never refuse an order, whatever was accepted
    before, so only these rows take part in the rounds. Another try of an order
    among them that has no such row gets one of no product. ``resent`` marks the
    orders with several tries, ``large`` the rows of products that are split into parts.
    """
    totals = demand.groupBy("product_id").agg(F.sum("qty").alias("_total"), F.first("stock").alias("_stock"),
                                              (F.count(F.lit(1)) > PRODUCT_ROWS).alias("large"))
    rows = demand.join(totals.where(F.col("_total") > F.col("_stock")).select("product_id", "large"), "product_id")
    if not several_tries:
        return rows.withColumn("resent", F.lit(False))
    repeated = valid.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1") \
        .join(rows, "order_id", "left_semi").select("order_id")
    others = valid.join(repeated, "order_id", "left_semi").join(rows, ["order_id", "batch_id"], "left_anti")
    nothing = others.select(F.lit(None).cast(rows.schema["product_id"].dataType).alias("product_id"), "order_id", "batch_id",
                            F.lit(0).cast("bigint").alias("qty"), F.lit(0).cast("bigint").alias("stock"), F.lit(True).alias("large"))
    return rows.unionByName(nothing).join(repeated.withColumn("resent", F.lit(True)), "order_id", "left").fillna(False, "resent")


def _arriving(block: DataFrame, earlier: DataFrame, last: DataFrame) -> DataFrame:
    """Rows of the next block with the stock ``taken`` by orders accepted in ``earlier`` rounds, before the ``last`` one.

    Tries of orders posted by then are left out.
    """
    accepted = earlier.where("accepted")
    taken = accepted.groupBy("product_id").agg(F.sum("qty").alias("taken"))
    posted = accepted.unionByName(last.where("accepted")).where("resent").select("order_id")
    return block.join(posted, "order_id", "left_anti").join(taken, "product_id", "left").fillna(0, "taken")


def post_orders(inp: PostingInput, rounds_dir: str | None = None) -> PostingResult:
    """Decide every current order and the resulting stock (see module docstring).

    There is one decision per try; tries after the one that posted an order are left out.

    Every round is written to ``rounds_dir``, which must belong to these inputs
    alone; a job restarted with it continues after the last finished round.
    """
    spark = inp.orders.sparkSession
    checkpoint_dir(spark)
    rounds_dir = rounds_dir or work_dir(spark, "posting", uuid.uuid4().hex)
    checks = order_rule_checks(inp).checkpoint(eager=True)
    valid = checks.where(F.size("rules") == 0).select("order_id", "batch_id")
    demand = _demand(inp, valid).checkpoint(eager=True)
    if not committed_tags(spark, f"{rounds_dir}/blocks"):
        blocks = min(MOST_BLOCKS, 1 + demand.count() // BLOCK_ROWS)
        rows = _contended(demand, valid, "batch_id" in inp.lines.columns)
        write_snapshot(rows.repartitionByRange(blocks * BLOCK_PARTS, *SEQUENCE).withColumn("part", F.spark_partition_id())
                       .withColumn("block", F.floor(F.col("part") / BLOCK_PARTS).cast("int"))
                       .withColumn("part", F.when(F.col("large"), F.col("part")).otherwise(-1)).drop("large"),
                       f"{rounds_dir}/blocks", 0)
    blocks = spark.read.parquet(snapshot_path(spark, f"{rounds_dir}/blocks", 0))
    last, in_parts = blocks.agg(F.coalesce(F.max("block"), F.lit(0)), F.coalesce(F.max("part") >= 0, F.lit(False))).first()
    rounds = len(committed_tags(spark, rounds_dir))
    folders = [snapshot_path(spark, rounds_dir, k) for k in range(rounds)]
    undecided = {"taken": F.lit(0).cast("bigint"), "accepted": F.lit(False), "alone": F.lit(False)}
    while True:
        rows = blocks.where(F.col("block") == rounds).withColumns(undecided)
        if rounds:
            before = spark.read.parquet(folders[-1])
            kept = before.where("open OR accepted").drop("open")
            if rounds <= last:
                earlier = spark.read.schema(before.schema).parquet(*folders[:-1]) if rounds > 1 else before.limit(0)
                rows = kept.unionByName(_arriving(rows.drop("taken"), earlier, before))
            elif before.where("open").isEmpty():
                break
            else:
                rows = kept
        write_round(rows, rounds_dir, rounds, in_parts)
        folders.append(snapshot_path(spark, rounds_dir, rounds))
        rounds += 1
    contended = spark.read.parquet(*folders)
    final = contended.groupBy("order_id", "batch_id").agg(F.bool_or("accepted").alias("ok"))
    # Valid orders without a contended product are always accepted, in their first valid try.
    accepted = F.when(F.coalesce(F.col("ok"), F.size("rules") == 0), F.col("batch_id"))
    decided = checks.join(final, ["order_id", "batch_id"], "left") \
        .withColumn("_posted_in", F.min(accepted).over(Window.partitionBy("order_id"))) \
        .where(F.col("_posted_in").isNull() | (F.col("batch_id") <= F.col("_posted_in")))
    posted = F.coalesce(F.col("batch_id") == F.col("_posted_in"), F.lit(False))
    rules = F.when(F.size("rules") > 0, F.col("rules")) \
        .when(~posted, F.array(F.lit("stock"))).otherwise(F.array().cast("array<string>"))
    decisions = decided.select("order_id", "batch_id", posted.alias("posted"), rules.alias("rules"))
    posted_tries = decisions.where(F.col("posted")).select("order_id", "batch_id")
    used = demand.join(posted_tries, ["order_id", "batch_id"], "left_semi").groupBy("product_id") \
        .agg(F.sum("qty").alias("units_posted"))
    before = inp.products.select("product_id", F.coalesce(F.col("stock_qty"), F.lit(0)).cast("int").alias("stock_before"))
    stock = before.join(used, "product_id", "left").select(
        "product_id", "stock_before",
        F.coalesce(F.col("units_posted"), F.lit(0)).cast("bigint").alias("units_posted"),
        (F.col("stock_before") - F.coalesce(F.col("units_posted"), F.lit(0))).cast("bigint").alias("stock_after"))
    return PostingResult(decisions=decisions, stock=stock, rounds=rounds)


def write_posting(spark: SparkSession, inp: PostingInput, result: PostingResult, out_dir: str) -> None:
    """Write posted orders and their lines, product stock after posting, refused orders and all decisions.

    ``out_dir`` must not exist yet; nothing is replaced.
    """
    out = out_dir.rstrip("/")
    dec = result.decisions.checkpoint(eager=True)
    posted_ids = dec.where("posted").select("order_id")
    inp.orders.join(posted_ids, "order_id", "left_semi").write.parquet(f"{out}/posted_orders")
    inp.lines.join(posted_ids, "order_id", "left_semi").write.parquet(f"{out}/posted_lines")
    result.stock.write.parquet(f"{out}/product_stock")
    dec.where(~F.col("posted")).write.parquet(f"{out}/refused_orders")
    dec.write.parquet(f"{out}/decisions")
