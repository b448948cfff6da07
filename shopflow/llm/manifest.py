"""A Merkle manifest of a dataset: one hash vouches for all rows, and a short proof for each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import ready, stored

#: A node has up to 16 children: so many bits of a leaf's rank choose one.
FAN_BITS = 4
ROW_BITS = 33  # of monotonically_increasing_id: the row within its partition
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each as its UTF-8 length, a colon and its text; a null one is a hyphen."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; another row than the manifest's gives another root."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's to the root's children, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def with_ranks(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds ``tree`` (a number per group, rising in the order of groups), ``rank`` (from 0, within it) and ``total``.

    Rows are sorted into ranges over all groups, so a group of any size spreads
    over tasks. Ranks come from the row counts per range and group; nulls are first.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", ROW_BITS)
    whole = Window.partitionBy("of")
    runs = placed.groupBy(F.col(group).alias("of"), part.alias("part")).agg(
        F.min("place").alias("begin"), F.count(F.lit(1)).alias("n")).select(
        "of", "part", F.min("begin").over(whole).alias("tree"), F.sum("n").over(whole).alias("total"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("begin")).alias("shift"))
    return placed.join(runs, (part == F.col("part")) & F.col(group).eqNullSafe(F.col("of"))) \
        .withColumn("rank", F.col("place") + F.col("shift")).drop("place", "shift", "part", "of")


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """The inner nodes of all trees, level by level, from ``tree, total, rank, digest, row``.

    A node is labelled with the interval of leaf ranks that it covers, ``first`` to
    before ``end``, and holds its children. A tree ends with the node that covers
    it all. A lone leaf has no hash above it: its digest is its node's.
    """
    highest = leaves.agg(F.max("total")).first()[0] or 1
    nodes = leaves.select("tree", "total", F.col("rank").alias("first"), (F.col("rank") + 1).alias("end"), "digest", "row")
    levels = []
    while not levels or highest > 1 << FAN_BITS * len(levels):
        below = nodes if not levels else nodes.where("end - first < total")
        children = F.sort_array(F.collect_list(F.struct(*[c for c in nodes.columns if c not in ("tree", "total", "children")])))
        nodes = stored(below.groupBy("tree", "total", F.shiftright("first", FAN_BITS * (len(levels) + 1)).alias("bucket"))
                       .agg(children.alias("children"))
                       .select("tree", "total", F.element_at("children", 1).first.alias("first"),
                               F.element_at("children", -1).end.alias("end"),
                               F.when(F.col("total") == 1, F.element_at("children", 1).digest)
                               .otherwise(F.sha2(F.array_join("children.digest", ""), 256)).alias("digest"), "children"))
        levels.append(nodes)
    return levels


def siblings(children: Column, first: Column, end: Column) -> Column:
    """What a parent covers without the interval of one child: the digests before it and after it."""
    def joined(outside) -> Column:
        return F.array_join(F.transform(F.filter(children, outside), lambda c: c.digest), "")

    return F.struct(joined(lambda c: c.end <= first).alias("before"), joined(lambda c: c.first >= end).alias("after"))


def attach_ancestors(levels: list[DataFrame]) -> DataFrame:
    """The lowest nodes with ``proof``, the siblings of their ancestors and their own, up to the top of the tree.

    Level by level from the top, each node meets the one whose interval contains
    its own. Both are found by the part of the tree that the upper level splits it
    into, so a join key has one parent and at most 16 children.
    """
    nodes = levels[-1].withColumn("proof", F.array().cast(PROOF))
    for height in range(len(levels) - 1, 0, -1):
        bucket = F.shiftright("first", FAN_BITS * (height + 1))
        above = nodes.select(F.col("tree").alias("above_tree"), bucket.alias("above_bucket"),
                             F.struct("first", "end", "children", "proof").alias("above"))
        inside = (F.col("first") >= F.col("above.first")) & (F.col("end") <= F.col("above.end"))
        own = siblings(F.col("above.children"), F.col("first"), F.col("end"))
        nodes = levels[height - 1].join(
            above, (F.col("tree") == F.col("above_tree")) & (bucket == F.col("above_bucket")) & inside, "left") \
            .withColumn("proof", F.when(F.col("above").isNull(), F.array().cast(PROOF))
                        .otherwise(F.concat(F.array(own), "above.proof"))).drop("above_tree", "above_bucket", "above")
    return nodes


def prove_leaves(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest, row`` of each leaf and its ``proof`` against the top of its tree."""
    leaf = F.col("leaf")
    own = F.when(F.col("total") > 1, F.array(siblings(F.col("children"), leaf.first, leaf.end)))
    return attach_ancestors(levels).withColumn("leaf", F.explode("children")).select(
        "tree", "leaf.digest", "leaf.row", F.concat(F.coalesce(own, F.array().cast(PROOF)), "proof").alias("proof"))


def tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of the node that covers all of each tree."""
    return reduce(DataFrame.union, [n.where("end - first = total").select("tree", "digest") for n in levels])


def dataset_manifest(rows: DataFrame, fields: list[str], key: str, group: str, keep: list[str] = ()) -> DataFrame:
    """Hashes all rows into a tree per ``group``, and the tops of these into one root.

    A leaf is the digest of the row's ``fields``. Leaves of a group ascend by
    ``key`` (nulls first, ties by digest), groups by name in UTF-8 order, null first;
    16 neighbours each become one node until one is left. Returns, for each row,
    the ``key``, the ``keep`` columns, ``leaf, subroot`` (its group's top), ``root`` and
    ``proof``, the neighbours' digests that lead from leaf to root. Repeated rows are
    leaves of their own; an empty table gives no rows.

    Texts are hashed where they are read; only digests are sorted and grouped.
    """
    ready(rows)
    leaves = stored(rows.select(F.struct(key, *keep).alias("row"), F.col(key).alias("key"), F.col(group).alias("group"),
                                row_digest(*[F.col(f) for f in fields]).alias("digest"))
                    .withColumn("copy", F.monotonically_increasing_id()))
    levels = build_levels(with_ranks(leaves, "group", "key", "digest", "copy"))
    groups = tops(levels).select(F.lit(0).alias("all"), F.col("tree").alias("row"), "digest")
    upper = build_levels(with_ranks(groups, "all", "row"))
    root = tops(upper).first()
    above = stored(prove_leaves(upper).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"),
                                              F.col("proof").alias("upper_proof")))
    return prove_leaves(levels).join(above, "tree").select(
        "row.*", F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).alias("root"),
        F.concat("proof", "upper_proof").alias("proof"))
