"""An invented bicycle shop whose few rows sit on the edges of the rules; expected answers are worked out by hand.

It has prices on both tier limits, two customers and two statuses of equal value,
a customer without orders, an order of an unknown customer and one without lines.
"""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import pytest

from shopflow.plans import lookups, posting, quality, sales
from shopflow.sources.feeds import FEEDS

MONDAY = dt.date(2021, 5, 3)
LOADED = dt.datetime(2021, 6, 1, 8)

RIDERS = [(7, "Ada", "north", True, 0), (12, "Bo", "north", False, 300), (19, "Cy", "south", None, 301), (23, "Di", "south", True, 700)]
PARTS = [(3, "Steel frame", "Frames", "3000.00", 2), (4, "Carbon frame", "Frames", "3000.01", 1), (5, "Front wheel", "Wheels", "1000.00", 9),
         (6, "Rear wheel", "Wheels", "999.99", 9), (8, "Bell", "Extras", "12.50", 40)]
# Order, customer, days after Monday, status, total.
ORDERS = [(50, 7, 0, "Delivered", "3000.00"), (51, 12, 0, "Shipped", "2025.00"), (52, 12, 6, "Delivered", "975.00"),
          (53, 19, 7, "Cancelled", "25.00"), (54, 404, 7, "Pending", "2000.00"), (55, 19, 8, "Pending", "25.00")]
# Item, order, product, quantity, price, discount.
ITEMS = [(900, 50, 3, 1, "3000.00", None), (901, 51, 5, 2, "1000.00", "0"), (902, 51, 8, 2, "12.50", "0"), (903, 52, 5, 1, "975.00", "2.5"),
         (904, 53, 8, 2, "12.50", None), (905, 54, 3, 1, "2000.00", "100")]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bicycles"))
    rows = {
        "shoppers": [(i, name, name + "son", f"{name}@bikes.example", "Town", state, MONDAY + dt.timedelta(joined), premium, LOADED)
                     for i, name, state, premium, joined in RIDERS],
        "products": [(i, name, kind, "Own brand", D(price), stock) for i, name, kind, price, stock in PARTS],
        "purchase_orders": [(i, who, MONDAY + dt.timedelta(day), status, D(total), 1, LOADED) for i, who, day, status, total in ORDERS],
        "order_lines": [(i, order, part, n, D(price), off and D(off), 1, LOADED) for i, order, part, n, price, off in ITEMS],
    }
    for feed, of_feed in rows.items():
        spark.createDataFrame(of_feed, FEEDS[feed]).write.parquet(f"{folder}/{feed}.parquet")
    return folder


def column(df, *names):
    return sorted(tuple(r[n] for n in names) if names[1:] else r[names[0]] for r in df.collect())


def test_selections_include_their_limits(spark, shop):
    assert column(sales.product_price_tiers(spark, shop), "product_id", "price_tier") == \
        [(3, "Mid-Range"), (4, "Premium"), (5, "Mid-Range"), (6, "Budget"), (8, "Budget")]
    assert column(lookups.orders_in_window_not_cancelled(spark, shop, "2021-05-09", "2021-05-10"), "order_id") == [52, 54]
    assert column(lookups.shoppers_joined_in_year(spark, shop, 2021), "customer_id") == [7]
    assert column(lookups.shoppers_joined_year_in_state(spark, shop, 2022, "north"), "customer_id") == [12]
    assert column(lookups.orders_on_day(spark, shop, "2021-05-03"), "order_id") == [50, 51]
    assert column(lookups.product_categories(spark, shop), "category") == ["Extras", "Frames", "Wheels"]
    assert lookups.order_count(spark, shop).first()[0] == 6


def test_joins_keep_the_sides_they_name(spark, shop):
    owner = {i: name for i, name, *_ in RIDERS}
    assert column(sales.orders_with_shopper(spark, shop), "order_id", "first_name") == \
        [(o, owner[who]) for o, who, *_ in ORDERS if who in owner]
    right = {r.order_id: r.first_name for r in sales.orders_right_shoppers(spark, shop).collect()}
    assert right == {o: owner.get(who) for o, who, *_ in ORDERS}
    left = {(r.customer_id, r.order_id) for r in sales.shoppers_left_orders(spark, shop).collect()}
    assert left == {(7, 50), (12, 51), (12, 52), (19, 53), (19, 55), (23, None)}
    both = sales.shopper_order_reconciliation(spark, shop).collect()
    assert len(both) == 7 and {r.order_id for r in both} == {None, *range(50, 56)}


def test_equal_values_rank_by_name_or_id(spark, shop):
    assert [tuple(r) for r in sales.status_count_revenue(spark, shop).collect()] == \
        [(1, "Delivered", 2, D(3975)), (2, "Pending", 2, D(2025)), (3, "Shipped", 1, D(2025)), (4, "Cancelled", 1, D(25))]
    top = [(r.customer_id, r.order_count, r.lifetime_value) for r in sales.top_customers_by_value(spark, shop).collect()]
    assert top == [(7, 1, D(3000)), (12, 2, D(3000)), (19, 2, D(50)), (23, 0, D(0))]


def test_totals(spark, shop):
    revenue, kinds = defaultdict(D), {i: kind for i, _, kind, *_ in PARTS}
    for _, _, part, n, price, _ in ITEMS:
        revenue[kinds[part]] += n * D(price)
    assert {r.category: r.revenue for r in sales.category_line_revenue(spark, shop).collect()} == revenue
    assert column(sales.category_average_price(spark, shop), "category", "average_price") == \
        [("Extras", D("12.50")), ("Frames", D("3000.01")), ("Wheels", D("1000.00"))]  # halves round up
    assert column(sales.category_average_over(spark, shop, "999.99"), "category") == ["Frames", "Wheels"]
    assert tuple(sales.delivered_split_counts(spark, shop).first()) == (2, 4)
    assert tuple(sales.cancellation_loss(spark, shop).first()) == (D(25), D(8050), 0.31)


def test_an_unknown_customer_breaks_one_rule_and_is_not_posted(spark, shop):
    broken = [tuple(r) for r in quality.foreign_key_orphans(spark, shop).collect()]
    assert len(broken) == 1 and "404" not in broken[0][0] and broken[0][0] == "purchase_orders"
    assert column(posting.order_stock_posting(spark, shop), "order_id", "posted") == [(o, o != 54) for o in range(50, 56)]
    left = {r.product_id: r.stock_after for r in posting.product_stock_after_posting(spark, shop).collect()}
    assert left == {3: 1, 4: 1, 5: 6, 6: 9, 8: 36}
