"""Operators on small inputs built here, including awkward rows, against brute-force answers."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.operators import cleaning as C
from shopflow.operators import quality as Q
from shopflow.operators.current import latest_rows
from shopflow.operators.merge import committed_tags, read_table, snapshot_path, upsert_latest
from shopflow.operators.posting import PostingInput, post_orders
from shopflow.operators.stats import exact_median, most_frequent, top_k_per_group
from shopflow.plans.sales import price_tier
from shopflow.sources.feeds import PRODUCTS, PURCHASE_ORDERS


def test_latest_rows_keeps_newest_and_ignores_arrival_order(spark):
    t = dt.datetime
    rows = [(1, "a", t(2024, 1, 2)), (1, "b", t(2024, 1, 1)), (2, "c", t(2024, 1, 1)),
            (2, "c", t(2024, 1, 1)), (None, "x", t(2024, 1, 5))]
    df = spark.createDataFrame(rows, "k bigint, v string, ts timestamp")
    got = sorted(tuple(r) for r in latest_rows(df, "k", "ts").collect())
    assert got == [(1, "a", t(2024, 1, 2)), (2, "c", t(2024, 1, 1))]


def test_exact_median_matches_statistics_under_skew(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 1000))) for _ in range(3001)]
    rows += [("cold", float(v)) for v in (1, 2, 3, 10)] + [("cold", None), (None, 5.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["m"], r["n"]) for r in exact_median(df, ["g"], "v", out="m", count_out="n").collect()}
    assert got["cold"] == (2.5, 4)
    assert got[None] == (6.0, 2)
    hot = [v for g, v in rows if g == "hot"]
    assert got["hot"] == (statistics.median(hot), len(hot))


def test_global_median_and_empty_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_median(df, [], "v", out="m").first()["m"] == 2.5
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_median(empty, [], "v", out="m").count() == 0


def test_most_frequent_takes_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    assert most_frequent(df, [], "v", out="m").first()["m"] == "a"


def test_top_k_per_group_matches_sorting(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", None]), i, rnd.randint(0, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id bigint, units bigint")
    got = top_k_per_group(df, ["g"], [F.col("units").desc(), F.col("id").asc()], 3, salt_by="id")
    got = sorted((r["g"] or "", r["rank"], r["id"]) for r in got.collect())
    want = []
    for g in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        want += [(g or "", i + 1, r[1]) for i, r in enumerate(ordered)]
    assert got == sorted(want)


def test_price_tier_bounds(spark):
    prices = [("999.99",), ("1000.00",), ("3000.00",), ("3000.01",), (None,), ("0.00",), ("-5.00",)]
    df = spark.createDataFrame(prices, "p string").select(F.col("p").cast("decimal(10,2)").alias("p"))
    tiers = [r[0] for r in df.select(price_tier(F.col("p"))).collect()]
    assert tiers == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium", "Budget", "Budget"]


def test_column_profile_rounds_half_to_even(spark):
    df = spark.createDataFrame([(None,)] + [(1,)] * 31, "x int")
    row = Q.column_profile(df).first()
    assert (row["populated"], row["nulls"], row["null_pct"]) == (31, 1, 3.12)


def test_domain_rules_pass_nulls_and_catch_bounds(spark):
    rows = [(1, 1, 1, Decimal("5.00"), None), (2, 1, 1, Decimal("5.00"), Decimal("0")),
            (3, 1, 1, Decimal("5.00"), Decimal("100")), (4, 1, 1, Decimal("5.00"), Decimal("100.01")),
            (5, 1, 1, Decimal("-50.00"), Decimal("0"))]
    df = spark.createDataFrame(rows, "item_id bigint, order_id bigint, quantity int, unit_price decimal(10,2), "
                                     "discount_pct decimal(5,2)")
    got = sorted((r["rule"], r["row_key"]) for r in Q.domain_violations(df, Q.LINES_SPEC).collect())
    assert got == [("discount_range", 4), ("unit_price_positive", 5)]


def test_defaults_fill_only_omitted_columns(spark):
    omitted = spark.createDataFrame([(1,)], "order_id bigint")
    row = Q.apply_defaults(omitted, Q.ORDERS_SPEC, PURCHASE_ORDERS).first()
    assert row["status"] == "Pending"
    explicit = spark.createDataFrame([(1, None)], "order_id bigint, status string")
    assert Q.apply_defaults(explicit, Q.ORDERS_SPEC, PURCHASE_ORDERS).first()["status"] is None
    stock = Q.apply_defaults(spark.createDataFrame([(7,)], "product_id bigint"), Q.PRODUCTS_SPEC, PRODUCTS)
    assert stock.first()["stock_qty"] == 0


def test_dedupe_keeps_earliest_and_nulls_match(spark):
    rows = [("f", 3, "a", None), ("f", 1, "a", None), ("f", 2, "b", 1.0)]
    df = spark.createDataFrame(rows, "_file string, _line int, x string, y double")
    got = sorted(tuple(r) for r in C.dedupe_keep_first(df, ["x", "y"]).collect())
    assert got == [("f", 1, "a", None), ("f", 2, "b", 1.0)]


def test_fill_and_derive_truncate_imputed_quantity(spark):
    df = spark.createDataFrame([(4.0, None), (1.0, 2), (1.0, 3)], "unit_price double, quantity bigint")
    types = {"unit_price": "double", "quantity": "bigint"}
    plan = C.plan_fills(df, types)
    assert plan.value["quantity"] == 2.5
    filled, _ = C.fill_gaps(df, types, plan, widen={"quantity"})
    out = C.derive_total(filled, "unit_price", "quantity").collect()
    assert (out[0]["quantity"], out[0]["total_amount"]) == (2, 8.0)


def test_total_is_price_without_quantity(spark):
    df = spark.createDataFrame([("3",)], "list_price string")
    assert C.derive_total(df, "list_price", None).first()["total_amount"] == 3.0


def test_price_quantity_detection():
    assert C.find_price_quantity(["list_price", "unit_price", "qty"]) == ("list_price", "qty")
    with pytest.raises(ValueError):
        C.find_price_quantity(["price_per_qty"])


def test_text_without_values_gets_fallback(spark):
    df = spark.createDataFrame([(None,), (None,)], "s string")
    plan = C.plan_fills(df, {"s": "string"})
    assert plan.value["s"] == "Unspecified"


def _brute_post(orders, lines, customers, stock):
    stock = dict(stock)
    out = {}
    by_order = {}
    for ln in lines:
        by_order.setdefault(ln[0], []).append(ln)
    for oid, batch, cust, status, day, total in sorted(orders, key=lambda o: (o[1], o[0])):
        ok = cust in customers and status in ("Pending", "Shipped", "Delivered", "Cancelled") \
            and day is not None and total is not None and total >= 0
        need = {}
        for _, pid, qty, price, disc in by_order.get(oid, []):
            if pid not in stock or qty is None or qty <= 0 or price is None or price <= 0 or \
                    (disc is not None and not 0 <= disc <= 100):
                ok = False
            else:
                need[pid] = need.get(pid, 0) + qty
        if ok and all(stock[p] >= q for p, q in need.items()):
            for p, q in need.items():
                stock[p] -= q
            out[oid] = True
        else:
            out[oid] = False
    return out, stock


def test_posting_matches_sequential_loop(spark):
    rnd = random.Random(11)
    day = dt.date(2024, 1, 1)
    orders = [(i, i // 10, rnd.choice([1, 2, 3, 99]), rnd.choice(["Pending", "Delivered", "delivered"]),
               day, Decimal(rnd.choice(["10.00", "-1.00"]) if rnd.random() < 0.1 else "10.00"))
              for i in range(60)]
    lines = [(rnd.randrange(60), rnd.choice([1, 2, 3, 4]), rnd.choice([1, 2, 3, -1]), Decimal("2.00"), None)
             for _ in range(150)]
    stock = {1: 20, 2: 15, 3: 40, 4: 5}
    inp = PostingInput(
        orders=spark.createDataFrame(orders, "order_id bigint, batch_id bigint, customer_id bigint, status string, "
                                             "order_date date, total_amount decimal(12,2)"),
        lines=spark.createDataFrame(lines, "order_id bigint, product_id bigint, quantity int, "
                                           "unit_price decimal(10,2), discount_pct decimal(5,2)"),
        customers=spark.createDataFrame([(1,), (2,), (3,)], "customer_id bigint"),
        products=spark.createDataFrame([(p, s) for p, s in stock.items()] + [(5, None)],
                                       "product_id bigint, stock_qty int"))
    result = post_orders(inp)
    want, left = _brute_post(orders, lines, {1, 2, 3}, {**stock, 5: 0})
    got = {r["order_id"]: r["posted"] for r in result.decisions.collect()}
    assert got == want
    assert {r["product_id"]: r["stock_after"] for r in result.stock.collect()} == left


def _scarce_posting(spark):
    """Made-up orders that want far more of ten products than there is, and what a plain loop posts of them."""
    rnd = random.Random(5)
    orders = [(i, i // 10, 1, "Pending", dt.date(2024, 1, 1), Decimal("10.00")) for i in range(400)]
    lines = [(i, p, rnd.choice([1, 2, 3]), Decimal("2.00"), None) for i in range(400) for p in rnd.sample(range(10), 2)]
    stock = {p: 60 for p in range(10)}
    inp = PostingInput(
        orders=spark.createDataFrame(orders, "order_id bigint, batch_id bigint, customer_id bigint, status string, "
                                             "order_date date, total_amount decimal(12,2)"),
        lines=spark.createDataFrame(lines, "order_id bigint, product_id bigint, quantity int, "
                                           "unit_price decimal(10,2), discount_pct decimal(5,2)"),
        customers=spark.createDataFrame([(1,)], "customer_id bigint"),
        products=spark.createDataFrame(list(stock.items()), "product_id bigint, stock_qty int"))
    return inp, _brute_post(orders, lines, {1}, stock)


def test_a_posting_round_leaves_out_orders_far_behind(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr("shopflow.operators.posting.BLOCK_ROWS", 200)
    inp, (want, left) = _scarce_posting(spark)
    result = post_orders(inp, f"{tmp_dir}/rounds")
    assert {r["order_id"]: r["posted"] for r in result.decisions.collect()} == want
    assert {r["product_id"]: r["stock_after"] for r in result.stock.collect()} == left
    first = spark.read.parquet(snapshot_path(spark, f"{tmp_dir}/rounds", 0))
    assert 0 < first.count() < 400 and first.agg(F.max("order_id")).first()[0] < 200


def test_a_long_chain_of_orders_for_one_product_takes_few_rounds(spark):
    # Each made-up pair halves the stock left and then wants one more than there is.
    wanted = [q for k in reversed(range(12)) for q in (2 ** k, 2 ** k + 1)]
    ids = range(len(wanted))
    inp = PostingInput(
        orders=spark.createDataFrame([(i, 0, 1, "Pending", dt.date(2024, 1, 1), Decimal("5.00")) for i in ids],
                                     "order_id bigint, batch_id bigint, customer_id bigint, status string, "
                                     "order_date date, total_amount decimal(12,2)"),
        lines=spark.createDataFrame([(i, 7, wanted[i], Decimal("1.00"), None) for i in ids],
                                    "order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
                                    "discount_pct decimal(5,2)"),
        customers=spark.createDataFrame([(1,)], "customer_id bigint"),
        products=spark.createDataFrame([(7, 2 ** 12)], "product_id bigint, stock_qty int"))
    result = post_orders(inp)
    assert {r.order_id: r.posted for r in result.decisions.collect()} == {i: i % 2 == 0 for i in ids}
    assert result.stock.first()["stock_after"] == 1 and result.rounds <= 3


def test_products_on_very_many_lines_are_posted_in_parts(spark, monkeypatch):
    monkeypatch.setattr("shopflow.operators.posting.PRODUCT_ROWS", 20)
    inp, (want, left) = _scarce_posting(spark)
    result = post_orders(inp)
    assert {r["order_id"]: r["posted"] for r in result.decisions.collect()} == want
    assert {r["product_id"]: r["stock_after"] for r in result.stock.collect()} == left


def test_two_lines_that_fit_alone_but_not_together_are_refused(spark):
    inp = PostingInput(
        orders=spark.createDataFrame([(1, 0, 1, "Pending", dt.date(2024, 1, 1), Decimal("5.00"))],
                                     "order_id bigint, batch_id bigint, customer_id bigint, status string, "
                                     "order_date date, total_amount decimal(12,2)"),
        lines=spark.createDataFrame([(1, 7, 3, Decimal("1.00"), None), (1, 7, 3, Decimal("1.00"), None)],
                                    "order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
                                    "discount_pct decimal(5,2)"),
        customers=spark.createDataFrame([(1,)], "customer_id bigint"),
        products=spark.createDataFrame([(7, 5)], "product_id bigint, stock_qty int"))
    result = post_orders(inp)
    assert [tuple(r) for r in result.decisions.select("posted", "rules").collect()] == [(False, ["stock"])]
    assert result.stock.first()["stock_after"] == 5


def test_merging_batches_again_or_late_matches_latest(spark, tmp_dir):
    t = dt.datetime
    rows = [(1, "Pending", 0, t(2024, 1, 1)), (2, "Pending", 0, t(2024, 1, 1)), (1, "Shipped", 1, t(2024, 1, 3)),
            (2, "Cancelled", 2, t(2024, 1, 2)), (2, "Cancelled", 2, t(2024, 1, 2)), (3, "Pending", 0, t(2024, 1, 1))]
    feed = spark.createDataFrame(rows, "order_id bigint, status string, batch_id bigint, loaded_at timestamp")
    table = f"{tmp_dir}/orders"
    assert upsert_latest(spark, table, feed.where("batch_id < 2 AND order_id < 3"), "order_id", "loaded_at")
    assert upsert_latest(spark, table, feed.where("order_id < 3"), "order_id", "loaded_at")
    assert upsert_latest(spark, table, feed, "order_id", "loaded_at")  # order 3 arrives late for batch 0
    assert committed_tags(spark, f"{table}/delta") == [0, 1, 2]
    got = sorted(tuple(r) for r in read_table(spark, table, "order_id", "loaded_at", feed.schema).collect())
    assert got == sorted(tuple(r) for r in latest_rows(feed, "order_id", "loaded_at").collect())
    assert not upsert_latest(spark, table, feed, "order_id", "loaded_at")


def test_upsert_writes_nothing_when_nothing_is_newer(spark, tmp_dir):
    t = dt.datetime
    feed = spark.createDataFrame([(1, "x", t(2024, 1, 2))], "k bigint, v string, ts timestamp")
    table = f"{tmp_dir}/t"
    assert upsert_latest(spark, table, feed, "k", "ts")
    older = spark.createDataFrame([(1, "old", t(2024, 1, 1))], "k bigint, v string, ts timestamp")
    assert not upsert_latest(spark, table, older, "k", "ts")
    assert not upsert_latest(spark, table, feed, "k", "ts")
    assert [tuple(r) for r in read_table(spark, table, "k", "ts", feed.schema).collect()] == [(1, "x", t(2024, 1, 2))]


def test_union_by_name_aligns_and_reconciles(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, name string")
    b = spark.createDataFrame([(2.5, 7)], "id double, qty int")
    c = spark.createDataFrame([("z", 1)], "name string, id int")
    out = C.union_by_name([a, b, c])
    assert out.columns == ["id", "name", "qty"]
    assert dict(out.dtypes)["id"] == "double"
    assert sorted(tuple(r) for r in out.collect()) == [(1.0, "x", None), (1.0, "z", None), (2.5, None, 7)]


def test_columns_by_type(spark):
    df = spark.createDataFrame([(1, 2.0, "a", True)], "a bigint, b double, c string, d boolean")
    assert C.columns_by_type(df, True) == ["a", "b"]
    assert C.columns_by_type(df, False) == ["c", "d"]


def test_insert_order_batch_all_or_nothing(spark, tmp_dir):
    from shopflow.plans.quality import insert_order_batch

    t = dt.datetime(2024, 1, 1)
    table = f"{tmp_dir}/orders"
    spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), "Pending", Decimal("5.00"), 0, t)], PURCHASE_ORDERS) \
        .write.parquet(table)
    shoppers = spark.createDataFrame([(1,)], "customer_id bigint")
    bad = spark.createDataFrame([(2, 1, dt.date(2024, 1, 2), "Pending", Decimal("5.00"), 1, t),
                                 (2, 1, dt.date(2024, 1, 2), "Pending", Decimal("5.00"), 1, t),
                                 (1, 9, None, "Lost", Decimal("-1.00"), 1, t)], PURCHASE_ORDERS)
    got = sorted((r["rule"], r["order_id"], r["n_rows"]) for r in insert_order_batch(spark, table, bad, shoppers).collect())
    assert got == [("customer_ref", 1, 1), ("duplicate_key", 2, 2), ("existing_key", 1, 1), ("not_null", 1, 1),
                   ("status", 1, 1), ("total_amount", 1, 1)]
    assert spark.read.parquet(table).count() == 1
    good = spark.createDataFrame([(3, 1, dt.date(2024, 1, 3), "Shipped", Decimal("7.00"), 1, t)], PURCHASE_ORDERS)
    assert insert_order_batch(spark, table, good, shoppers).count() == 0
    assert sorted(r["order_id"] for r in spark.read.parquet(table).collect()) == [1, 3]


def test_sum_before_matches_running_totals(spark):
    from shopflow.operators.stats import in_slices, sum_before

    rnd = random.Random(8)
    rows = [(rnd.choice([1, 1, 1, 2, None]), rnd.randint(0, 3), i, rnd.randint(0, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "g bigint, b bigint, o bigint, v bigint")
    got = {(r["g"], r["o"]): r["s"] for r in sum_before(in_slices(df, "g", ["b", "o"]), "g", ["b", "o"], F.col("v"), "s").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])):
            want[(g, r[2])] = total
            total += r[3]
    assert got == want


def test_heavy_hitters_find_every_frequent_value(spark):
    from collections import Counter

    from shopflow.operators.stats import heavy_hitters

    rnd = random.Random(12)
    values = [7] * 900 + [rnd.randint(0, 5000) for _ in range(3000)] + [8] * 300 + [9] * 120 + [None] * 40
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "p bigint").repartition(6)
    got = [(r["p"], r["_n"]) for r in heavy_hitters(df, "p", 3).collect()]
    counts = Counter(v for v in values if v is not None)
    assert got == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]


def test_rows_made_equal_by_filling_both_remain(spark):
    df = spark.createDataFrame([("f", 1, 1.0, None), ("f", 2, 1.0, 5.0)], "_file string, _line int, x double, y double")
    types = {"x": "double", "y": "double"}
    filled, _ = C.fill_gaps(df, types, C.plan_fills(df.drop("_file", "_line"), types), widen=set())
    assert sorted(tuple(r) for r in filled.select("x", "y").collect()) == [(1.0, 5.0), (1.0, 5.0)]


def test_average_threshold_uses_the_unrounded_mean(spark, tmp_dir):
    from shopflow.plans.sales import category_average_over

    rows = [(1, "a", "Gadgets", "b", Decimal("2000.00"), 1), (2, "b", "Gadgets", "b", Decimal("2000.01"), 1),
            (3, "c", "Gadgets", "b", Decimal("2000.00"), 1), (4, "d", "Flat", "b", Decimal("2000.00"), 1)]
    spark.createDataFrame(rows, PRODUCTS).write.parquet(f"{tmp_dir}/products.parquet")
    got = [tuple(r) for r in category_average_over(spark, tmp_dir, "2000.00").collect()]
    assert got == [("Gadgets", Decimal("2000.00"))]


def test_category_means_are_exact(spark, tmp_dir):
    from shopflow.plans.sales import category_average_over, category_average_price

    def products(category, cents, n, last):
        return spark.range(n).select(
            F.col("id").alias("product_id"), F.lit("p").alias("product_name"), F.lit(category).alias("category"),
            F.lit("b").alias("brand"), ((F.lit(cents) + F.when(F.col("id") == 0, last).otherwise(0)) / 100)
            .cast("decimal(10,2)").alias("unit_price"), F.lit(1).alias("stock_qty"))

    # One cent among many products: means just above 2000 and just below a half cent.
    rows = products("above", 200_000, 3_000_001, 1).union(products("equal", 200_000, 10, 0))
    half = products("half", 200_000, 15_000_001, 7_500_000)
    rows.union(half).write.parquet(f"{tmp_dir}/products.parquet")
    assert {r.category for r in category_average_over(spark, tmp_dir).collect()} == {"above", "half"}
    assert {r.category: str(r.average_price) for r in category_average_price(spark, tmp_dir).collect()} == {
        "above": "2000.00", "equal": "2000.00", "half": "2000.00"}
