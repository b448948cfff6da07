"""Posting batch by batch against a plain loop over the batches."""

import pytest
from pyspark.sql import functions as F

from shopflow.operators.batch_posting import posting_record
from shopflow.plans.posting import POSTED_FEEDS, order_posting_by_batch
from shopflow.sources.feeds import read_feed

STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")


def by_loop(orders, lines, customers, products):
    """first batch, posted batch and units per order; stock after each batch; late lines."""
    stock = {p.product_id: p.stock_qty or 0 for p in products}
    known_orders, known_lines, first, posted, after, late = {}, {}, {}, {}, {}, []
    for batch in sorted({r.batch_id for r in orders} | {r.batch_id for r in lines}):
        tried = set()
        for r in orders:
            if r.batch_id == batch:
                tried.add(r.order_id)
                first.setdefault(r.order_id, batch)
                if r.order_id not in known_orders or r.loaded_at > known_orders[r.order_id].loaded_at:
                    known_orders[r.order_id] = r
        for r in lines:
            if r.batch_id == batch:
                if r.order_id in posted:
                    late.append((r.item_id, r.order_id, batch, posted[r.order_id][0]))
                if r.item_id not in known_lines or r.loaded_at > known_lines[r.item_id].loaded_at:
                    known_lines[r.item_id] = r
        items = {}
        for r in known_lines.values():
            items.setdefault(r.order_id, []).append(r)
        for order_id in sorted(tried - posted.keys()):
            o, own, wanted = known_orders[order_id], items.get(order_id, []), {}
            if not (o.customer_id in customers and o.status in STATUSES and o.order_date and o.total_amount is not None
                    and o.total_amount >= 0 and all(
                        r.product_id in stock and (r.quantity or 0) > 0 and (r.unit_price or 0) > 0
                        and 0 <= (r.discount_pct or 0) <= 100 for r in own)):
                continue
            for r in own:
                wanted[r.product_id] = wanted.get(r.product_id, 0) + r.quantity
            if all(stock[p] >= n for p, n in wanted.items()):
                posted[order_id] = batch, sum(wanted.values())
                for p, n in wanted.items():
                    stock[p] -= n
                    after[batch, p] = stock[p]
    return {o: (b, *posted.get(o, (None, None))) for o, b in first.items()}, after, late


@pytest.mark.parametrize("scarce", [1, 10])
def test_equals_a_loop_over_batches_and_later_runs_go_on(spark, odd_dir, tmp_dir, scarce):
    feeds = {name: read_feed(spark, odd_dir, name) for name in POSTED_FEEDS}
    # Little stock refuses many orders, and every fifth order comes again two batches later.
    feeds["products"] = feeds["products"].withColumn("stock_qty", (F.col("stock_qty") / scarce).cast("int"))
    again = feeds["purchase_orders"].where("order_id % 5 = 0").withColumns(
        {"batch_id": F.col("batch_id") + 2, "loaded_at": F.expr("loaded_at + interval 1 day")})
    feeds["purchase_orders"] = feeds["purchase_orders"].union(again)
    rows = {name: df.collect() for name, df in feeds.items()}
    want, stock, late = by_loop(rows["purchase_orders"], rows["order_lines"], {r.customer_id for r in rows["shoppers"]},
                                rows["products"])
    for name in ("products", "shoppers"):
        feeds[name].write.parquet(f"{tmp_dir}/{name}.parquet")
    for arrived in ("batch_id <= 4", "batch_id > 4"):
        for name in ("purchase_orders", "order_lines"):
            feeds[name].where(arrived).write.mode("append").parquet(f"{tmp_dir}/{name}.parquet")
        got = order_posting_by_batch(spark, tmp_dir, f"{tmp_dir}/record").collect()
    assert {r.order_id: tuple(r)[1:] for r in got} == want
    record = {name: posting_record(spark, f"{tmp_dir}/record", name) for name in ("stock", "late_lines", "tries", "posted_lines")}
    assert {(r.batch_id, r.product_id): r.stock_after for r in record["stock"].collect()} == stock
    assert sorted(map(tuple, record["late_lines"].collect())) == sorted(late)
    assert record["tries"].where("posted = (size(rules) > 0)").count() == 0
    assert record["posted_lines"].agg(F.sum("quantity")).first()[0] == sum(units or 0 for *_, units in want.values())
    assert scarce > 1 or any(b != p for b, p, _ in want.values() if p is not None)


def test_equals_a_loop_when_tries_of_an_order_lie_in_several_blocks(spark, odd_dir, tmp_dir, monkeypatch):
    monkeypatch.setattr("shopflow.operators.posting.BLOCK_ROWS", 5000)
    test_equals_a_loop_over_batches_and_later_runs_go_on(spark, odd_dir, tmp_dir, 10)
