"""A deduplicated ledger that takes in CSV parts as they arrive, with fill values kept current.

Old parts and old rows are never read again. What a new part needs to know of them is
kept beside the ledger: a digest of each distinct row, and how often each value occurs
in the columns that are filled. Counts can be added up, and medians and most frequent
values follow from them exactly.

Each commit takes some parts and writes one folder that counts only once marked:
``rows`` (new to the ledger), ``digests``, ``values`` and ``files``, the figures after each part.
"""

from __future__ import annotations

from collections import defaultdict
from math import ceil, floor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.cleaning import FALLBACK_TEXT
from shopflow.operators.merge import committed_tags, fresh_snapshot_path, mark_committed, snapshot_path
from shopflow.operators.stats import in_slices
from shopflow.sources.ledger import list_csv_parts, parse_parts
from shopflow.streaming.ledger import FIELD_ALIASES, LEDGER_FIELDS, standard_rows

NUMBERS, TEXTS = ["unit_price", "quantity"], ["category", "payment_method"]
#: Digits with an optional sign and fraction.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
TABLES = {
    "rows": "file_path string, line_no int, " + ", ".join(
        f"{c} {'double' if c in NUMBERS else 'string'}" for c in LEDGER_FIELDS),
    "digests": "digest binary",
    "values": "name string, number double, text string, n bigint",
    "files": "file_path string, status string, new_rows bigint, repeated_rows bigint, ledger_rows bigint, "
             "unit_price_median double, quantity_median double, category_mode string, payment_method_mode string",
}


def merged(spark: SparkSession, state: str, table: str) -> DataFrame:
    """One of the ``TABLES`` over all finished commits."""
    folders = [snapshot_path(spark, state, tag) for tag in committed_tags(spark, state)]
    if not folders:
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(*[f"{folder}/{table}" for folder in folders])


def row_digest(fields: list[str]):
    """A digest that is equal for rows whose fields are all equal, nulls included."""
    texts = [F.col(c).cast("string") for c in fields]
    return F.unhex(F.md5(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts])))


def medians_after_each(counts: DataFrame, files: int) -> dict[tuple[str, int], float]:
    """The median per ``name`` after each of ``files`` parts, from ``name, value, file, n``.

    Values are dealt into slices in their order. Sums per slice and part tell in
    which slice the middle lies after each part; only its values are looked at.
    """
    sliced = in_slices(counts, "name", ["value"])
    sums: dict[str, dict[int, list[int]]] = defaultdict(lambda: defaultdict(lambda: [0] * files))
    for name, part, file, n in sliced.groupBy("name", "slice", "file").agg(F.sum("n")).collect():
        for later in range(max(file, 0), files):
            sums[name][part][later] += n
    wanted = []
    for name, parts in sums.items():
        for file in range(files):
            total, before = sum(held[file] for held in parts.values()), 0
            for part in sorted(parts):
                upto = before + parts[part][file]
                for end, rank in enumerate((floor((total + 1) / 2), ceil((total + 1) / 2))):
                    if before < rank <= upto:
                        wanted.append((name, part, file, end, rank - before))
                before = upto
    if not wanted:
        return {}
    ranks = counts.sparkSession.createDataFrame(wanted, "of string, part int, upto int, end int, rank bigint")
    near = sliced.join(F.broadcast(ranks), (F.col("name") == F.col("of")) & (F.col("slice") == F.col("part"))
                       & (F.col("file") <= F.col("upto"))) \
        .groupBy("name", "upto", "end", "rank", "value").agg(F.sum("n").alias("n"))
    reached = F.sum("n").over(Window.partitionBy("name", "upto", "end").orderBy("value"))
    middle = near.withColumn("reached", reached).where("reached >= rank").groupBy("name", "upto", "end").agg(F.min("value"))
    ends = defaultdict(list)
    for name, file, _, value in middle.collect():
        ends[name, file].append(value)
    return {key: sum(values) / len(values) for key, values in ends.items()}


def modes_after_each(counts: DataFrame, files: int) -> dict[tuple[str, int], str]:
    """The most frequent value per ``name`` after each part; the smallest of equals.

    Counts only grow, so the best after a part is the one before or a value of that part.
    """
    so_far = F.sum("n").over(Window.partitionBy("name", "value").orderBy("file"))
    best = counts.withColumn("c", so_far).groupBy("name", "file").agg(F.min(F.struct((-F.col("c")).alias("c"), "value")).alias("b"))
    found = {(r.name, r.file): (r.b.c, r.b.value.encode()) for r in best.collect()}
    out = {}
    for name in {name for name, _ in found}:
        top = found.get((name, -1))
        for file in range(files):
            top = min(filter(None, (top, found.get((name, file)))), default=None)
            if top:
                out[name, file] = top[1].decode()
    return out


def merge_new_parts(spark: SparkSession, folder: str, state: str, files_per_commit: int = 128) -> int:
    """Takes in the parts of ``folder`` not yet merged, oldest first; returns the number of commits made."""
    listing = list_csv_parts(spark, folder)
    done = {r.file_path for r in merged(spark, state, "files").select("file_path").collect()}
    order = sorted((r for r in listing.collect() if r.file_path not in done), key=lambda r: (r.modified_at, r.file_path.encode()))
    groups = [order[i:i + files_per_commit] for i in range(0, len(order), files_per_commit)]
    for group in groups:
        _merge(spark, spark.createDataFrame(group, listing.schema), [r.file_path for r in group], state)
    return len(groups)


def _merge(spark: SparkSession, parts: DataFrame, paths: list[str], state: str) -> None:
    tags = committed_tags(spark, state)
    out = fresh_snapshot_path(state, tags[-1] + 1 if tags else 0)
    parsed = parse_parts(spark, parts, FIELD_ALIASES)
    intake = {r.file_path: r for r in parsed.files.collect()}
    places = spark.createDataFrame([(path, i) for i, path in enumerate(paths)], "file_path string, file int")
    rows = standard_rows(spark, parsed).join(F.broadcast(places), "file_path") \
        .withColumns({c: F.when(F.col(c).rlike(NUMBER), F.col(c).try_cast("double")) for c in NUMBERS}) \
        .withColumn("digest", row_digest(LEDGER_FIELDS))
    first = rows.groupBy("digest").agg(F.min(F.struct("file", "line_no", "file_path", *LEDGER_FIELDS)).alias("row"))
    new = first.join(merged(spark, state, "digests"), "digest", "left_anti").select("digest", "row.*").checkpoint(eager=True)
    new.drop("digest", "file").write.parquet(f"{out}/rows")
    new.select("digest").write.parquet(f"{out}/digests")

    nothing = {"double": F.lit(None).cast("double"), "string": F.lit(None).cast("string")}
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("number"), nothing["string"].alias("text")) for c in NUMBERS],
                    *[F.struct(F.lit(c).alias("name"), nothing["double"].alias("number"), F.col(c).alias("text")) for c in TEXTS])
    values = new.select("file", F.inline(cells)).where("number IS NOT NULL OR text IS NOT NULL") \
        .groupBy("name", "number", "text", "file").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    values.groupBy("name", "number", "text").agg(F.sum("n").alias("n")).write.parquet(f"{out}/values")
    old = merged(spark, state, "values").groupBy("name", "number", "text").agg(F.sum("n").alias("n")).withColumn("file", F.lit(-1))
    counts = old.unionByName(values)
    medians = medians_after_each(counts.where("number IS NOT NULL").selectExpr("name", "number AS value", "file", "n"), len(paths))
    modes = modes_after_each(counts.where("text IS NOT NULL").selectExpr("name", "text AS value", "file", "n"), len(paths))

    added = dict(new.groupBy("file").count().collect())
    held = merged(spark, state, "files").agg(F.max("ledger_rows")).first()[0] or 0
    figures = []
    for i, path in enumerate(paths):
        if intake[path].status != "accepted":
            figures.append((path, "rejected", *[None] * 7))
            continue
        held += added.get(i, 0)
        figures.append((path, "accepted", added.get(i, 0), intake[path].data_rows - added.get(i, 0), held,
                        *[medians.get((c, i)) for c in NUMBERS], *[modes.get((c, i), FALLBACK_TEXT) for c in TEXTS]))
    spark.createDataFrame(figures, TABLES["files"]).coalesce(1).write.parquet(f"{out}/files")
    mark_committed(spark, out)


def part_figures(spark: SparkSession, state: str) -> DataFrame:
    """Per accepted part: its new and repeated rows, and the ledger's size, medians and most frequent values after it."""
    return merged(spark, state, "files").where("status = 'accepted'").drop("status")
