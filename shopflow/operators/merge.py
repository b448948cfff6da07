"""Upserts into persistent current tables, restart-safe without a table format.

A current table keeps the latest version of every key. It is stored as a
series of complete snapshots, ``{table}/v=<tag>/attempt=<id>/``, each
written by one Spark job into a folder of its own. A snapshot counts only
once its ``_SUCCESS`` marker exists (the file committer writes it last), so
a job that dies mid-write leaves nothing that a reader or a restart would
trust, and the retry writes a new attempt instead of deleting anything.
The newest committed snapshot is the table.

A keyed current table is a ``KeyedLog``: each merge commits only the rows
that are newer than the stored version of their key, and a full base is
compacted every few commits. The greatest version wins and ties are
identical rows, so the result depends only on the set of rows and merging
the same rows twice changes nothing. When the incoming rows change no key
the merge writes nothing at all.

For load batches the commit tag is the batch id, so the table itself
records progress: a restart merges the batches above the newest committed
tag, in ascending order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.current import latest_rows


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _committed_attempts(spark: SparkSession, fs, version_dir) -> list[str]:
    done = []
    for st in fs.listStatus(version_dir):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("attempt="):
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(st.getPath().toString())
    return sorted(done)


def committed_tags(spark: SparkSession, table: str) -> list[int]:
    """Tags of the snapshots of ``table`` that finished writing, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    tags = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and _committed_attempts(spark, fs, st.getPath()):
            tags.append(int(name[2:]))
    return sorted(tags)


def snapshot_path(spark: SparkSession, table: str, tag: int) -> str:
    """Folder of the committed snapshot ``tag`` (the first finished attempt)."""
    fs, _ = _fs(spark, table)
    version_dir = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/v={tag:020d}")
    attempts = _committed_attempts(spark, fs, version_dir)
    if not attempts:
        raise FileNotFoundError(f"no committed snapshot {tag} in {table}")
    return attempts[0]


def fresh_snapshot_path(table: str, tag: int) -> str:
    """A new, unused folder for one attempt at writing snapshot ``tag``.

    Every attempt writes its own folder, so a retry after a failure never
    has to delete what an earlier attempt left behind; readers only trust
    attempts whose ``_SUCCESS`` marker exists, and attempts at one tag hold
    the same rows.
    """
    return f"{table.rstrip('/')}/v={tag:020d}/attempt={uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, table: str, tag: int) -> None:
    df.write.parquet(fresh_snapshot_path(table, tag))


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker of an attempt folder filled by several writes."""
    fs, path = _fs(spark, folder)
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"), False).close()


def newer_rows(incoming: DataFrame, stored: DataFrame, key: str, version: str) -> DataFrame:
    """Latest incoming row per key, kept only when newer than the stored version of its key."""
    latest = latest_rows(incoming, key, version)
    current = stored.select(key, F.col(version).alias("_stored"))
    return latest.join(current, key, "left") \
        .where(F.col("_stored").isNull() | (F.col(version) > F.col("_stored"))).drop("_stored")


def upsert_latest(spark: SparkSession, table: str, incoming: DataFrame, key: str, version: str,
                  tag: int | None = None, schema=None) -> bool:
    """Merge ``incoming`` into the keyed table at ``table``, keeping the latest version per key.

    All load batches in ``incoming`` are merged in one pass and one commit, so a
    stop leaves either none or all of them merged. Batches merged before change
    nothing, and rows that arrive late for one are still taken.

    Only rows newer than the stored version of their key are committed
    (materialised first, so the rows checked are the rows written); when
    there is none nothing is written. Returns whether a commit was made.
    """
    from shopflow.session import checkpoint_dir

    checkpoint_dir(spark)
    log = KeyedLog(spark, table, key, version, schema or incoming.schema)
    last = log.last_tag()
    rows = incoming.select(*[f.name for f in log.schema.fields])
    stored = log.lookup(rows.select(key).distinct()).select(key, version)
    changes = newer_rows(rows, stored, key, version).checkpoint(eager=True)
    if changes.isEmpty():
        return False
    log.commit(tag if tag is not None else (0 if last is None else last + 1), changes)
    return True


def read_table(spark: SparkSession, table: str, key: str, version: str, schema) -> DataFrame:
    """The current rows of a keyed table written by ``upsert_latest``."""
    return KeyedLog(spark, table, key, version, schema).as_of()


class KeyedLog:
    """A current table kept as a compacted base plus per-commit deltas of changed rows.

    Commit ``t`` writes only the rows that changed in it (``delta/v=t``);
    every ``compact_every`` commits the current table is also written whole
    (``base/v=t``). The table as of a tag is the latest version per key over
    the newest base at or below it and the deltas after that base: a commit
    costs a write of its changes, not of the whole table. Every file is
    written once, into its own attempt folder.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, version: str, schema,
                 compact_every: int = 8):
        self.spark, self.root, self.key, self.version = spark, root.rstrip("/"), key, version
        self.schema, self.compact_every = schema, compact_every

    def tags(self) -> tuple[list[int], list[int]]:
        return committed_tags(self.spark, f"{self.root}/base"), committed_tags(self.spark, f"{self.root}/delta")

    def last_tag(self) -> int | None:
        bases, deltas = self.tags()
        return max(bases + deltas) if bases or deltas else None

    def as_of(self, below: int | None = None, columns: list[str] | None = None) -> DataFrame:
        """The table after every commit with a tag lower than ``below`` (all commits if None)."""
        bases, deltas = self.tags()
        if below is not None:
            bases = [t for t in bases if t < below]
            deltas = [t for t in deltas if t < below]
        base = bases[-1] if bases else None
        parts = []
        if base is not None:
            parts.append(snapshot_path(self.spark, f"{self.root}/base", base))
        parts += [snapshot_path(self.spark, f"{self.root}/delta", t) for t in deltas if base is None or t > base]
        cols = columns or [f.name for f in self.schema.fields]
        if not parts:
            return self.spark.createDataFrame([], self.schema).select(*cols)
        rows = self.spark.read.schema(self.schema).parquet(*parts)
        keep = [self.key] + [c for c in cols if c != self.key]
        if self.version not in keep:
            keep.append(self.version)
        if base is not None and len(parts) == 1:
            return rows.select(*cols)
        return latest_rows(rows.select(*keep), self.key, self.version).select(*cols)

    def lookup(self, keys: DataFrame, below: int | None = None) -> DataFrame:
        """Latest stored rows of the keys in ``keys`` (one ``key`` column), as of ``below``.

        Stored rows are first filtered to those keys with a semi join, so only
        the matching rows are shuffled for the latest-version choice.
        """
        bases, deltas = self.tags()
        if below is not None:
            bases = [t for t in bases if t < below]
            deltas = [t for t in deltas if t < below]
        base = bases[-1] if bases else None
        parts = []
        if base is not None:
            parts.append(snapshot_path(self.spark, f"{self.root}/base", base))
        parts += [snapshot_path(self.spark, f"{self.root}/delta", t) for t in deltas if base is None or t > base]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*parts).join(keys, self.key, "left_semi")
        return latest_rows(rows, self.key, self.version)

    def commit(self, tag: int, changes: DataFrame, retention: object | None = None) -> None:
        """Record ``changes`` (newer versions only) as commit ``tag``; compact when due.

        ``retention`` (a version value) drops keys older than it at compaction.
        """
        write_snapshot(changes.select(*[f.name for f in self.schema.fields]), f"{self.root}/delta", tag)
        bases, deltas = self.tags()
        since = [t for t in deltas if not bases or t > bases[-1]]
        if len(since) >= self.compact_every:
            full = self.as_of(tag + 1)
            if retention is not None:
                full = full.where(F.col(self.version) >= F.lit(retention))
            write_snapshot(full, f"{self.root}/base", tag)
