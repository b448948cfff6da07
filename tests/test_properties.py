"""Properties: cleaning steps are stable, and results do not depend on the number of partitions."""

import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators import cleaning as C
from shopflow.operators.stats import exact_median, most_frequent, top_k_per_group
from shopflow.plans import posting, sales


def _rows(seed, n=300):
    rnd = random.Random(seed)
    return [(f"f{rnd.randint(0, 2)}", i, rnd.choice(["a", "b", None]), rnd.choice([1.0, 2.5, None]),
             rnd.choice([1, 2, 3, None])) for i in range(n)]


SCHEMA = "_file string, _line int, s string, d double, q bigint"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_deduplication_is_idempotent(spark, seed):
    df = spark.createDataFrame(_rows(seed), SCHEMA)
    once = C.dedupe_keep_first(df, ["s", "d", "q"])
    twice = C.dedupe_keep_first(once, ["s", "d", "q"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@pytest.mark.parametrize("seed", [4, 5])
def test_imputation_keeps_populated_cells(spark, seed):
    df = spark.createDataFrame(_rows(seed), SCHEMA)
    types = {"s": "string", "d": "double", "q": "bigint"}
    plan = C.plan_fills(df.drop("_file", "_line"), types)
    filled, _ = C.fill_gaps(df, types, plan, widen=set())
    before = {(r["_file"], r["_line"]): r for r in df.collect()}
    for r in filled.collect():
        old = before[(r["_file"], r["_line"])]
        for c in types:
            if old[c] is not None:
                assert r[c] == old[c]
            else:
                assert r[c] is not None


def _run_with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return sorted((tuple(r) for r in fn().collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_statistics_do_not_depend_on_partitions(spark):
    rnd = random.Random(9)
    df = spark.createDataFrame([(rnd.choice(["x", "y", None]), float(rnd.randint(0, 50)), i) for i in range(500)],
                               "g string, v double, id bigint")
    jobs = [lambda: exact_median(df, ["g"], "v", out="m", count_out="n"),
            lambda: most_frequent(df, ["g"], "v", out="m"),
            lambda: top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3, salt_by="id")]
    for job in jobs:
        assert _run_with_partitions(spark, 3, job) == _run_with_partitions(spark, 11, job)


def test_jobs_do_not_depend_on_partitions(spark, odd_dir):
    for job in (sales.state_median_order_value, sales.top_products_per_category, sales.order_total_mismatch):
        assert _run_with_partitions(spark, 3, lambda: job(spark, odd_dir)) == \
            _run_with_partitions(spark, 13, lambda: job(spark, odd_dir))


def test_posting_does_not_depend_on_partitions(spark, small_dir):
    from shopflow.operators.posting import post_orders

    inp = posting.posting_input(spark, small_dir)
    a = _run_with_partitions(spark, 3, lambda: post_orders(inp).decisions.select("order_id", "posted"))
    b = _run_with_partitions(spark, 9, lambda: post_orders(inp).decisions.select("order_id", "posted"))
    assert a == b


def test_exact_median_equals_statistics_median(spark):
    import statistics

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    groups = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                                st.one_of(st.none(), st.integers(-50, 50).map(float))), min_size=1, max_size=40)

    @settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(groups)
    def check(rows):
        df = spark.createDataFrame(rows, "g string, v double")
        got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", out="m").collect()}
        want = {}
        for g in {g for g, _ in rows}:
            vals = [v for k, v in rows if k == g and v is not None]
            if vals:
                want[g] = float(statistics.median(vals))
        assert got == want

    check()
