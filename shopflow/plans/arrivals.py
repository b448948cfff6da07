"""Load-batch arrival monitoring over the order feeds."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import work_dir
from shopflow.sources.feeds import read_feed
from shopflow.streaming.monitor import batch_metrics, monitor_batches

BATCH_ARRIVAL_MONITOR_SQL = """WITH f AS (SELECT order_id, min(batch_id) AS fb FROM purchase_orders GROUP BY order_id),
b AS (SELECT batch_id FROM purchase_orders UNION SELECT batch_id FROM order_lines),
o AS (SELECT batch_id, count(*) AS order_rows FROM purchase_orders GROUP BY batch_id),
n AS (SELECT fb AS batch_id, count(*) AS new_orders FROM f GROUP BY fb),
l AS (SELECT batch_id, count(*) AS line_rows FROM order_lines GROUP BY batch_id),
x AS (SELECT l.batch_id, count(*) AS orphan_lines FROM order_lines l LEFT JOIN f ON l.order_id = f.order_id
      WHERE f.fb IS NULL OR f.fb > l.batch_id GROUP BY l.batch_id)
SELECT b.batch_id, coalesce(o.order_rows, 0) AS order_rows, coalesce(n.new_orders, 0) AS new_orders,
  coalesce(o.order_rows, 0) - coalesce(n.new_orders, 0) AS resent_rows, coalesce(l.line_rows, 0) AS line_rows,
  coalesce(x.orphan_lines, 0) AS orphan_lines
FROM b LEFT JOIN o USING (batch_id) LEFT JOIN n USING (batch_id) LEFT JOIN l USING (batch_id)
LEFT JOIN x USING (batch_id)"""


def batch_arrival_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load batch: order rows, new orders, re-sent rows, lines and lines of not-yet-known orders."""
    state = work_dir(spark, "arrivals", hashlib.sha1(base_dir.encode()).hexdigest()[:12])
    orders = read_feed(spark, base_dir, "purchase_orders")
    lines = read_feed(spark, base_dir, "order_lines")
    monitor_batches(spark, orders, lines, state)
    return batch_metrics(spark, state)
