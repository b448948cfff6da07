"""Streaming jobs on small files written here, stopped and restarted between arrivals."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from shopflow.operators.merge import committed_tags
from shopflow.sources.feeds import ORDER_LINES, PURCHASE_ORDERS
from shopflow.streaming import orders as S

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _drop(spark, folder, name, rows, schema, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _order(oid, status, amount, minutes, day=dt.date(2024, 3, 1), batch=0):
    return (oid, 1, day, status, None if amount is None else Decimal(amount), batch,
            T0 + dt.timedelta(minutes=minutes))


def test_status_totals_follow_corrections_across_restarts(spark, tmp_dir):
    src, state = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "state")
    os.makedirs(src)
    _drop(spark, src, "a", [_order(1, "Pending", "10.00", 0), _order(2, "Pending", "5.00", 1),
                            _order(2, "Pending", "5.00", 1)], PURCHASE_ORDERS, 1_000)
    S.order_status_totals_stream(spark, src + "/*", state)
    first = {r["status"]: (r["status_count"], r["total_revenue"]) for r in S.order_status_totals(spark, state).collect()}
    assert first == {"Pending": (2, Decimal("15.00"))}
    # A correction, a stale older row and a new order arrive after a restart.
    _drop(spark, src, "b", [_order(1, "Shipped", "10.00", 5), _order(2, "Cancelled", "5.00", -10),
                            _order(3, None, None, 6)], PURCHASE_ORDERS, 2_000)
    S.order_status_totals_stream(spark, src + "/*", state)
    S.order_status_totals_stream(spark, src + "/*", state)
    got = {r["status"]: (r["status_count"], r["total_revenue"]) for r in S.order_status_totals(spark, state).collect()}
    assert got == {"Pending": (1, Decimal("5.00")), "Shipped": (1, Decimal("10.00")), None: (1, None)}


def test_product_units_count_resent_items_once(spark, tmp_dir):
    src, state = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "state")
    os.makedirs(src)
    line = lambda item, pid, qty, minutes: (item, 1, pid, qty, Decimal("2.50"), None, 0,
                                            T0 + dt.timedelta(minutes=minutes))
    _drop(spark, src, "a", [line(1, 7, 2, 0), line(2, 7, 1, 0), line(2, 7, 1, 0)], ORDER_LINES, 1_000)
    _drop(spark, src, "b", [line(1, 7, 5, 9), line(3, None, 1, 9), line(4, 8, None, 9)], ORDER_LINES, 2_000)
    S.product_units_stream(spark, src + "/*", state)
    got = {r["product_id"]: (r["lines"], r["units"], r["revenue"]) for r in S.product_units(spark, state).collect()}
    assert got == {7: (2, 6, Decimal("15.00")), 8: (1, 0, None)}


def test_daily_windows_apply_per_row_lateness(spark, tmp_dir):
    src, state = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "state")
    os.makedirs(src)
    d = dt.date(2024, 3, 1)
    rows = [_order(1, "Pending", "1.00", 0, d), _order(2, "Pending", "1.00", 1, d - dt.timedelta(days=40)),
            _order(3, "Pending", "1.00", 0, d - dt.timedelta(days=40)),
            _order(1, "Shipped", "1.00", 2, d), _order(4, "Pending", "1.00", 3, None)]
    _drop(spark, src, "a", rows, PURCHASE_ORDERS, 1_000)
    S.daily_windows_stream(spark, src + "/*", state, lateness_days=30)
    got = {r["order_date"]: (r["orders"], r["late_rows"]) for r in S.daily_counts(spark, state).collect()}
    # Order 3 shares the first arrival time, so no earlier row makes it late; order 2 arrives after.
    assert got == {d: (1, 0), d - dt.timedelta(days=40): (1, 1)}


def test_strict_running_max_ignores_ties(spark):
    rows = [(1, 10), (1, 50), (2, 20), (3, 5)]
    df = spark.createDataFrame(rows, "us bigint, v int")
    got = sorted(tuple(r) for r in S.strict_running_max(df, "us", "v", "m", chunk_us=2).select("us", "v", "m").collect())
    assert got == [(1, 10, None), (1, 50, None), (2, 20, 50), (3, 5, 50)]



def test_batch_monitor_resumes_with_same_result(spark, odd_dir, tmp_dir):
    from shopflow.sources.feeds import read_feed
    from shopflow.streaming.monitor import batch_metrics, monitor_batches

    orders = read_feed(spark, odd_dir, "purchase_orders")
    lines = read_feed(spark, odd_dir, "order_lines")
    one_go = os.path.join(tmp_dir, "one")
    monitor_batches(spark, orders, lines, one_go)
    stepped = os.path.join(tmp_dir, "stepped")
    ids = sorted(r[0] for r in orders.select("batch_id").distinct().collect())
    cut = ids[len(ids) // 2]
    monitor_batches(spark, orders.where(f"batch_id <= {cut}"), lines.where(f"batch_id <= {cut}"), stepped,
                    batches_per_commit=2)
    monitor_batches(spark, orders, lines, stepped)
    assert monitor_batches(spark, orders, lines, stepped) == []
    a = sorted(tuple(r) for r in batch_metrics(spark, one_go).collect())
    b = sorted(tuple(r) for r in batch_metrics(spark, stepped).collect())
    assert a == b


def test_days_close_once_with_final_counts(spark, tmp_dir):
    src, state = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "state")
    os.makedirs(src)
    d = dt.date(2024, 3, 1)
    _drop(spark, src, "a", [_order(1, "Pending", "1.00", 0, d), _order(2, "Pending", "1.00", 1, d)],
          PURCHASE_ORDERS, 1_000)
    _drop(spark, src, "b", [_order(3, "Pending", "1.00", 60, d + dt.timedelta(days=45))], PURCHASE_ORDERS, 2_000)
    S.daily_windows_stream(spark, src + "/*", state, lateness_days=30, max_files_per_trigger=1)
    closed = [(r["order_date"], r["orders"]) for r in S.closed_days(spark, state).collect()]
    assert closed == [(d, 2)]


@pytest.mark.parametrize("run, table, schema", [
    (S.order_status_totals_stream, "totals", PURCHASE_ORDERS), (S.daily_windows_stream, "day_counts", PURCHASE_ORDERS),
    (S.product_units_stream, "products", ORDER_LINES)])
def test_many_small_files_make_one_trigger(spark, tmp_dir, run, table, schema):
    src, state = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "state")
    os.makedirs(src)
    for i in range(10):
        row = _order(i, "Pending", "1.00", i) if schema is PURCHASE_ORDERS else (i, 1, 7, 1, Decimal("1.00"), None, 0, T0)
        _drop(spark, src, f"f{i}", [row], schema, 1_000 + i)
    run(spark, src + "/*", state)
    assert committed_tags(spark, f"{state}/{table}") == [0]


@pytest.mark.parametrize("files", [1, 8])
def test_versions_past_the_retention_count_anew_for_any_trigger_size(spark, tmp_dir, files):
    src, state = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "state")
    os.makedirs(src)
    for day in range(0, 50, 5):
        rows = [(100 + day, 1, 7, 1, Decimal("1.00"), None, 0, T0 + dt.timedelta(days=day))]
        if day in (0, 5, 45):  # item 1: a correction in time, and one after the retention
            rows.append((1, 1, 7, 10 + day, Decimal("1.00"), None, 0, T0 + dt.timedelta(days=day)))
        _drop(spark, src, f"f{day:02}", rows, ORDER_LINES, 1_000 + day)
    S.product_units_stream(spark, src + "/*", state, retention_days=30, max_files_per_trigger=files)
    got = [tuple(r) for r in S.product_units(spark, state).select("product_id", "lines", "units").collect()]
    assert got == [(7, 12, 10 + 15 + 55)]


@pytest.mark.parametrize("files", [1, 8])
def test_an_order_sent_again_after_its_day_closed_counts_once(spark, tmp_dir, files):
    src, state = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "state")
    os.makedirs(src)
    first, later = dt.date(2024, 3, 1), dt.date(2024, 5, 1)
    for i, (order, day) in enumerate([(1, first), (2, later), (3, later), (1, later), (1, later + dt.timedelta(1))]):
        _drop(spark, src, f"f{i}", [_order(order, "Pending", "1.00", 60 * i, day)], PURCHASE_ORDERS, 1_000 + i)
    S.daily_windows_stream(spark, src + "/*", state, lateness_days=30, max_files_per_trigger=files)
    assert sorted(tuple(r) for r in S.daily_counts(spark, state).collect()) == [(first, 1, 0), (later, 2, 0)]
