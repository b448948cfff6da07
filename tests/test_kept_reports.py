"""Reports that follow changes over time, against plain loops over the same rows."""

import datetime as dt
from decimal import Decimal

from shopflow.plans.reports import category_revenue_by_batch, order_status_cleaning_map, orders_with_shopper_of_day
from shopflow.plans.sales import status_spelling_variants
from shopflow.sources.feeds import FEEDS, read_feed

REVENUE_FEEDS = ["order_lines", "category_changes", "products"]


def test_orders_keep_the_customer_record_of_their_day(spark, odd_dir):
    records, orders = {}, {}
    for r in read_feed(spark, odd_dir, "shoppers").collect():
        records.setdefault(r.customer_id, []).append(r)
    for r in read_feed(spark, odd_dir, "purchase_orders").collect():
        if r.order_id not in orders or r.loaded_at > orders[r.order_id].loaded_at:
            orders[r.order_id] = r
    want = {}
    for o in orders.values():
        valid = [r for r in records.get(o.customer_id, []) if o.order_date and r.updated_at.date() <= o.order_date]
        r = max(valid, key=lambda r: r.updated_at, default=None)
        want[o.order_id] = (o.customer_id, o.order_date, o.total_amount,
                            *((r.city, r.state, r.is_premium, r.updated_at) if r else [None] * 4))
    got = orders_with_shopper_of_day(spark, odd_dir).collect()
    assert len(got) == len(want) and {r.order_id: tuple(r)[1:] for r in got} == want


def revenue_by_loop(lines, moves, products):
    out = {}
    for batch in sorted({r.batch_id for r in lines} | {r.batch_id for r in moves}):
        items, places = {}, {p.product_id: (dt.datetime.min, p.category) for p in products}
        for r in lines:
            if r.batch_id <= batch and (r.item_id not in items or r.loaded_at > items[r.item_id].loaded_at):
                items[r.item_id] = r
        for r in moves:
            if r.batch_id <= batch and r.product_id in places and r.changed_at > places[r.product_id][0]:
                places[r.product_id] = r.changed_at, r.category
        for r in items.values():
            if r.product_id in places:
                key = batch, places[r.product_id][1]
                revenue, units = out.get(key, (None, None))
                if r.quantity is not None:
                    units = (units or 0) + r.quantity
                    if r.unit_price is not None:
                        revenue = (revenue or Decimal(0)) + r.quantity * r.unit_price
                out[key] = revenue, units
    return out


def test_category_revenue_follows_lines_and_moves(spark, odd_dir, tmp_dir):
    feeds = {name: read_feed(spark, odd_dir, name) for name in REVENUE_FEEDS}
    want = revenue_by_loop(*[feeds[name].collect() for name in REVENUE_FEEDS])
    feeds["products"].write.parquet(f"{tmp_dir}/products.parquet")
    for arrived in ("batch_id <= 3", "batch_id BETWEEN 4 AND 5", "batch_id > 5"):
        for name in REVENUE_FEEDS[:2]:
            feeds[name].where(arrived).write.mode("append").parquet(f"{tmp_dir}/{name}.parquet")
        for _ in range(2):  # again changes nothing
            got = category_revenue_by_batch(spark, tmp_dir, f"{tmp_dir}/state").collect()
    assert len(got) == len(want) and {(r.batch_id, r.category): (r.revenue, r.units) for r in got} == want


def test_status_spellings_follow_the_cleaning_rule(spark, tmp_dir):
    statuses = ["Pending", "\tpending\n", " SHIPPED ", "Shipped", "Returned", "", None, " SHIPPED "]
    rows = [(i, 1, dt.date(2022, 1, 1), status, Decimal(1), 0, dt.datetime(2022, 1, 2)) for i, status in enumerate(statuses)]
    spark.createDataFrame(rows, FEEDS["purchase_orders"]).write.parquet(f"{tmp_dir}/purchase_orders.parquet")
    assert {tuple(r) for r in status_spelling_variants(spark, tmp_dir).collect()} == \
        {("\tpending\n", "Pending", 1), (" SHIPPED ", "Shipped", 2)}
    after = {r.status: r.orders_after for r in order_status_cleaning_map(spark, tmp_dir).collect() if r.orders_after}
    assert after == {"Pending": 2, "Shipped": 3, "Returned": 1, "": 1, None: 1}
