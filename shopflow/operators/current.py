"""Latest-version selection.

Feeds re-send records: a customer whose city changed, an order whose status
was corrected, a line whose quantity was amended. The *current* row of a key
is the one with the greatest version timestamp. Rows that share key and
timestamp are exact copies in these feeds, so picking any of them is exact.

The selection is a single hash-partitioned aggregation: ``max_by`` over a
struct of the remaining columns keeps one value per key in the partial
(map-side) aggregate, so re-sent rows that land in the same input split are
collapsed before the shuffle. The result depends only on the set of rows,
never on their arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.sources.feeds import FEED_KEYS


def latest_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows with a null key are dropped (they cannot be addressed). Column
    order is preserved.
    """
    cols = df.columns
    rest = [c for c in cols if c != key]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*rest), F.col(version)).alias("_latest"))
    )
    return picked.select(key, *[F.col(f"_latest.{c}").alias(c) for c in rest]).select(*cols)


def current(df: DataFrame, feed: str, columns=()) -> DataFrame:
    """Current rows of a raw feed, by the feed's key and version columns.

    With ``columns``, only the key, those columns (and the version, for the
    choice) are carried: rows that share key and version are copies, so
    projecting first gives the same rows, and the Parquet scan then reads
    only the needed columns. A struct inside the aggregate would otherwise
    keep every column alive.
    """
    key, version = FEED_KEYS[feed]
    if columns:
        keep = [key] + [c for c in columns if c != key]
        if version is None:
            return df.select(*keep)
        picked = latest_rows(df.select(*keep, *([version] if version not in keep else [])), key, version)
        return picked.select(*keep)
    if version is None:
        return df
    return latest_rows(df, key, version)


def as_known_by_batch(rows: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """The latest version of each key as of each load batch that has one: ``key, batch_id, until`` and the columns.

    It holds from ``batch_id`` to before ``until``, the key's next batch (null if there is none).
    """
    versions = rows.groupBy(key, "batch_id").agg(F.max(F.struct(version, *columns)).alias("_version"))
    by_batch = Window.partitionBy(key).orderBy("batch_id")
    return versions.select(key, "batch_id", F.lead("batch_id").over(by_batch).alias("until"),
                           F.max("_version").over(by_batch).alias("_version")) \
        .select(key, "batch_id", "until", *[F.col(f"_version.{c}").alias(c) for c in columns])
