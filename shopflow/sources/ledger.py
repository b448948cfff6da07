"""Read a folder of CSV ledger parts as one consolidated ledger.

Back-office exports arrive as many CSV parts that disagree on column order,
on the case of header names and on which columns they carry. Reading them
with one multi-file CSV scan would bind columns by position and silently
misread a part with swapped columns, so the folder is read in four steps:

1. **List** the files directly in the folder whose names end in ``.csv``
   (case-sensitive). Spark's file readers skip names starting with ``_``
   or ``.``, so the listing asks the file system itself.
2. **Read lines** in parallel: byte ranges of the files are spread over tasks
   and each task streams its ranges record by record (``mapInPandas`` with
   ``pyarrow.fs``), emitting ``(file_path, line_no, line)``. Line numbers
   are exact and no file name is filtered.
3. **Decide per file**: the header is a file's first non-blank line; a
   file is rejected whole when it has no non-blank line (``empty``), when
   it is not valid UTF-8 (``invalid_utf8``) or when a data row has more
   fields than its header (``extra_fields``). Short rows are kept and
   padded with nulls; blank lines are skipped.
4. **Parse and align** every data line JVM-side with ``from_csv``
   (RFC 4180 quoting, doubled quotes), pick each field by the position of
   its column in that file's header, map missing-value tokens to null and
   type each column with one aggregate over the whole ledger.

Only metadata reaches the driver: the file listing and the distinct header
variants.
"""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.session import checkpoint_dir, ship_package

# Field values that mean "missing" in the ledger exports: the empty field and these tokens.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null", "NaN", "None", "#N/A"]

INT_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

LINE_SCHEMA = "file_path string, line_no int, line string, bad_utf8 boolean"
#: Bytes of a part that one task reads; longer parts are split.
RANGE_BYTES = 128 << 20
_SURVEY_SCHEMA = ("file_path string, uri string, begin long, end long, n long, open_if_outside boolean, since_if_outside long, "
                  "open_if_inside boolean, since_if_inside long")
_SURVEY_COLUMNS = [field.split()[0] for field in _SURVEY_SCHEMA.split(", ")]
_QUOTED = '"[^"]*"'
_CLOSING_QUOTE = re.compile(rb'(?:[^"]|"")*+"')
_WHOLE_FIELDS = re.compile(rb'(?:(?:"(?:[^"]|"")*+"[^,]*+|(?!")[^,]*+)(?:,|\Z))*+')


@dataclass
class LedgerScan:
    """The consolidated ledger of a folder before cleaning.

    ``rows`` holds ``_file`` and ``_line`` (the row's position, used only for
    ordering) followed by the data columns, typed. ``columns`` lists the data
    columns in first-appearance order (files in path order) with the
    spelling of that first appearance; ``types`` maps them to ``bigint``,
    ``double`` or ``string``. ``files`` is the per-file intake decision.
    """

    files: DataFrame
    rows: DataFrame
    columns: list[str]
    types: dict[str, str]
    in_every_file: frozenset = frozenset()


def _filesystem(uri: str):
    """The file system of a URI and the path within it."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        local = uri[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if uri.startswith("s3a://") or uri.startswith("s3n://"):
        uri = "s3://" + uri.split("://", 1)[1]
    return pafs.FileSystem.from_uri(uri)


def list_csv_parts(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """Files directly in ``folder`` whose names end in ``suffix`` (case-sensitive).

    Returns ``file_path`` (``<folder name>/<file name>``), ``uri``, ``size``
    and ``modified_at``. Subfolders are not entered.
    """
    from pyarrow import fs as pafs

    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    base = folder.rstrip("/").rsplit("/", 1)[-1]
    store, inside = _filesystem(root)
    rows = [(f"{base}/{found.base_name}", f"{root}/{found.base_name}", found.size,
             pd.Timestamp(found.mtime_ns // 1_000_000, unit="ms", tz="UTC").to_pydatetime())
            for found in store.get_file_info(pafs.FileSelector(inside))
            if found.type == pafs.FileType.File and found.base_name.endswith(suffix)]
    schema = "file_path string, uri string, size bigint, modified_at timestamp"
    return spark.createDataFrame(rows, schema)


def _open_uri(uri: str):
    filesystem, path = _filesystem(uri)
    return filesystem.open_input_file(path)


def _lines_from(stream, begin: int, end: int, block: int = 1 << 20):
    """Physical lines that start at byte ``begin`` or later, and whether they start before ``end``.

    Goes on past ``end`` for as long as it is asked: a record may end there.
    """
    skip = begin > 0
    at = max(begin - 1, 0)  # a line starts at ``begin`` only if the byte before ends one
    stream.seek(at)
    rest: list[bytes] = []
    while buf := stream.read(block):
        first, *others = buf.split(b"\n")
        rest.append(first)
        for following in others:
            line = b"".join(rest)
            if not skip:
                yield line, at < end
            skip, rest = False, [following]
            at += len(line) + 1
    if any(rest) and not skip:
        yield b"".join(rest), at < end


def _is_open(record: bytes) -> bool:
    """Whether a quoted field of the record hasn't ended."""
    return b'"' in record and _WHOLE_FIELDS.match(record).end() < len(record)


def _open_after(line: bytes, was_open: bool) -> bool:
    """Whether a quoted field goes on after the line, given whether one did before it."""
    if not was_open:
        return _is_open(line)
    closing = _CLOSING_QUOTE.match(line)
    return not closing or _is_open(b"-" + line[closing.end():])


def _survey(lines) -> tuple[int, list[tuple[bool, int]]]:
    """Lines that start in a range and, for a range entered outside and inside a quoted field, how it is left.

    That is whether a field is still open, and the line where its record began
    (from 1; 0 if it began before the range).
    """
    n, left = 0, [(False, 0), (True, 0)]
    for line, inside in lines:
        if not inside:
            break
        n += 1
        line = line.removesuffix(b"\r")
        left = [(now, since if was_open else n) for was_open, since in left for now in [_open_after(line, was_open)]]
    return n, left


def _records(lines, no: int, is_open: bool, unclosed):
    """The records that begin in a range, each with the number of its first line.

    Lines that share a quoted field are one record. ``no`` lines come before the
    range, and ``is_open`` tells that it starts within a record of an earlier one.
    A quote that is never closed joins nothing: from line ``unclosed`` on, or from
    where the last record began if the file ends in it, each line is a record.
    """
    held = []
    for line, inside in lines:
        if not inside and not held:
            return
        no += 1
        line = line.removesuffix(b"\r")
        if unclosed and no >= unclosed:
            yield no, line
        elif is_open and not held:
            is_open = _open_after(line, True)
        else:
            is_open = _open_after(line, bool(held))
            held.append((no, line))
            if not is_open:
                yield held[0][0], b"\n".join(text for _, text in held)
                held = []
    yield from held


def _survey_ranges(batches):
    for pdf in batches:
        out = []
        for r in pdf.itertuples():
            with _open_uri(r.uri) as stream:
                n, left = _survey(_lines_from(stream, r.begin, r.end))
            out.append((r.file_path, r.uri, r.begin, r.end, n, *left[0], *left[1]))
        yield pd.DataFrame(out, columns=_SURVEY_COLUMNS)


def _enter_ranges(pdf: pd.DataFrame) -> pd.DataFrame:
    """Where each range of one file is entered: lines before it, whether in a record, and any quote left open."""
    out, no, is_open, since = [], 0, False, 0
    for r in pdf.sort_values("begin").itertuples():
        out.append((r.file_path, r.uri, r.begin, r.end, no, is_open))
        is_open, began = (r.open_if_inside, r.since_if_inside) if is_open else (r.open_if_outside, r.since_if_outside)
        since = no + began if began else since
        no += r.n
    frame = pd.DataFrame(out, columns=["file_path", "uri", "begin", "end", "lines_before", "is_open"])
    frame["unclosed"] = since if is_open else 0
    return frame


def _read_ranges(batches):
    """Task body: stream each listed range and emit its records in bounded chunks."""
    chunk = 65536

    def frame(fp, nos, lines, bads):
        return pd.DataFrame({"file_path": [fp] * len(nos), "line_no": nos, "line": lines, "bad_utf8": bads})

    for pdf in batches:
        for r in pdf.itertuples():
            nos, lines, bads = [], [], []
            with _open_uri(r.uri) as stream:
                for no, raw in _records(_lines_from(stream, r.begin, r.end), r.lines_before, r.is_open, r.unclosed):
                    try:
                        text, bad = raw.decode("utf-8"), False
                    except UnicodeDecodeError:
                        text, bad = raw.decode("utf-8", errors="replace"), True
                    nos.append(no)
                    lines.append(text)
                    bads.append(bad)
                    if len(nos) >= chunk:
                        yield frame(r.file_path, nos, lines, bads)
                        nos, lines, bads = [], [], []
            if nos:
                yield frame(r.file_path, nos, lines, bads)


def read_lines(parts: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the listed files, ``(file_path, line_no, line, bad_utf8)``.

    Files are spread over tasks in ranges of ``range_bytes``. Those of one range are
    read at once. Longer ones are surveyed first: each range counts its lines and
    finds how it leaves quoted fields, whatever came before; in turn, these tell
    each range its first line number and whether it starts within a record.
    """
    spark = parts.sparkSession
    ship_package(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    whole = parts.where(F.col("size") <= range_bytes).selectExpr(
        "file_path", "uri", "0L as begin", "size as end", "0L as lines_before", "false as is_open", "0L as unclosed")
    long = parts.where(F.col("size") > range_bytes) \
        .withColumn("begin", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))) \
        .select("file_path", "uri", "begin", F.least("size", F.col("begin") + range_bytes).alias("end"))
    surveyed = long.repartition(n).mapInPandas(_survey_ranges, _SURVEY_SCHEMA) \
        .groupBy("file_path").applyInPandas(_enter_ranges, whole.schema)
    return whole.union(surveyed).repartition(n).mapInPandas(_read_ranges, LINE_SCHEMA)


def field_count(line):
    """Number of comma-separated fields, commas inside quotes not counted."""
    unquoted = F.when(line.contains('"'), F.regexp_replace(line, _QUOTED, "")).otherwise(line)
    return F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def _parse_header(text: str) -> list[str]:
    return next(csv.reader([text], quotechar='"', doublequote=True), [])


def missing_to_null(col, tokens=MISSING_TOKENS):
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def file_intake(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Per listed file: header, status (accepted/rejected), reason and data row count."""
    nonblank = F.trim(F.col("line")) != ""
    # A header is as wide as itself, so a file's widest line tells whether any row is wider.
    # Only numbers are aggregated, as text among them would have all lines sorted; the headers are looked up afterwards.
    checkpoint_dir(lines.sparkSession)
    heads = lines.groupBy("file_path").agg(
        F.min(F.when(nonblank, F.col("line_no"))).alias("header_line"), F.count_if(nonblank).alias("_nonblank"),
        F.max(F.when(nonblank, field_count(F.col("line")))).alias("_widest"), F.bool_or("bad_utf8").alias("_bad")) \
        .checkpoint(eager=True)
    first = F.broadcast(heads.select("file_path", F.col("header_line").alias("line_no")))
    headers = lines.join(first, ["file_path", "line_no"]).select("file_path", F.col("line").alias("header"))
    info = parts.select("file_path", "modified_at").join(heads, "file_path", "left").join(headers, "file_path", "left")
    reason = (F.when(F.col("header").isNull(), "empty")
              .when(F.col("_bad"), "invalid_utf8")
              .when(F.col("_widest") > field_count(F.col("header")), "extra_fields"))
    return info.select(
        "file_path", "modified_at", "header", "header_line",
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("_nonblank") - 1).cast("bigint").alias("data_rows"))


def _column_layout(headers: list[tuple[str, str]],
                   aliases: dict[str, str] | None = None) -> tuple[list[str], dict[str, list]]:
    """Columns in first-appearance order and, per header text, each column's field position.

    ``headers`` is (header text, first file path having it). Names are
    matched ignoring case; a name that a header repeats gets a number, as in ``note_1``.
    """
    order: list[str] = []
    seen: dict[str, str] = {}
    parsed: dict[str, list[str]] = {}
    for text, _ in sorted(headers, key=lambda h: h[1].encode("utf-8")):
        names = _parse_header(text)
        lowered = [n.lower() for n in names]
        # An alias stands in for a name only when the header lacks that name.
        keys = [(aliases or {}).get(k, k) if (aliases or {}).get(k, k) not in lowered else k for k in lowered]
        repeats = [keys[:i].count(k) for i, k in enumerate(keys)]
        names, keys = ([f"{x}_{n}" if n else x for x, n in zip(xs, repeats)] for xs in (names, keys))
        parsed[text] = keys
        for n, k in zip(names, keys):
            if k not in seen:
                seen[k] = n
                order.append(k)
    positions = {text: [keys.index(k) + 1 if k in keys else None for k in order]
                 for text, keys in parsed.items()}
    return [seen[k] for k in order], positions


@dataclass
class ParsedParts:
    """Data lines of the accepted parts, as text aligned to the ledger's columns."""

    files: DataFrame             # per-file intake decision
    strings: DataFrame | None    # _file, _line and one string column per ledger column
    columns: list[str]           # first-appearance spelling, files in path order
    positions: dict[str, list]   # header text -> 1-based field position of each column (None if absent)


def parse_parts(spark: SparkSession, parts: DataFrame, aliases: dict[str, str] | None = None) -> ParsedParts:
    """Read, decide and align the listed parts; ``strings`` is None when no part is accepted.

    ``aliases`` maps lowercased header names onto other names (for example
    ``{"qty": "quantity"}``) before columns are matched.
    """
    # The files are read once; intake, typing and the job itself read the
    # checkpointed lines, which also cuts the lineage back to the files.
    # The intake, one row per file, is decided once too.
    checkpoint_dir(spark)
    lines = read_lines(parts).checkpoint(eager=True)
    intake = file_intake(lines, parts).checkpoint(eager=True)
    accepted = intake.where(F.col("status") == "accepted").select("file_path", "header", "header_line")
    variants = accepted.groupBy("header").agg(F.min("file_path").alias("first_path")).collect()
    if not variants:
        return ParsedParts(files=intake, strings=None, columns=[], positions={})
    columns, positions = _column_layout([(r["header"], r["first_path"]) for r in variants], aliases)
    width = max(len(_parse_header(h)) for h in positions) + 1
    wide = ", ".join(f"f{i} string" for i in range(width))

    pos_map = F.create_map(*[x for h, pos in positions.items()
                             for x in (F.lit(h), F.array(*[F.lit(p).cast("int") for p in pos]))])
    layouts = accepted.select("file_path", "header_line", F.element_at(pos_map, F.col("header")).alias("_pos"))
    data = lines.join(F.broadcast(layouts), "file_path") \
        .where((F.trim(F.col("line")) != "") & (F.col("line_no") > F.col("header_line")))
    parsed = F.from_csv(F.col("line"), wide, {"escape": '"', "mode": "PERMISSIVE", "multiLine": "true"})
    # Fields taken from ``parsed`` directly would each parse the line again.
    fields = F.transform(F.array(parsed), lambda row: F.array(*[row[f"f{i}"] for i in range(width)]))[0]
    # Most lines have nothing that a CSV parser treats specially, and splitting these is much faster.
    special = reduce(or_, [F.col("line").contains(c) for c in ('"', "\r", "\n", "\0")])
    fields = F.when(special, fields).otherwise(F.split("line", ",", -1))
    aligned = data.select(F.col("file_path").alias("_file"), F.col("line_no").alias("_line"), fields.alias("_f"), "_pos")
    # One function over all columns: written out for each, the generated code grows too large for the JVM to compile.
    values = F.transform("_pos", lambda at: missing_to_null(F.try_element_at(F.col("_f"), at)))
    strings = aligned.select("_file", "_line", values.alias("_values")) \
        .select("_file", "_line", *[F.col("_values")[i].alias(c) for i, c in enumerate(columns)])
    return ParsedParts(files=intake, strings=strings, columns=columns, positions=positions)


def listing_fingerprint(parts: DataFrame) -> str:
    """A digest of the listing (full paths, sizes, modification times): changes whenever a part does."""
    import hashlib

    rows = sorted((r["uri"], r["size"], str(r["modified_at"])) for r in parts.collect())
    return hashlib.sha1(repr(rows).encode()).hexdigest()[:16]


def scan_ledger(spark: SparkSession, folder: str, store: str | None = None) -> LedgerScan:
    """List, read, decide, align and type a folder of CSV parts (no cleaning).

    With ``store`` (a folder), the consolidated ledger and its intake are
    written there once per state of the folder (keyed by
    ``listing_fingerprint``) and later scans of the unchanged folder read
    them back instead of parsing the parts again. Raises ``ValueError`` when
    no listed file is accepted.
    """
    parts = list_csv_parts(spark, folder)
    if store is None:
        return _scan(spark, folder, parts)
    from shopflow.operators.merge import committed_tags, snapshot_path, write_snapshot

    root = f"{store.rstrip('/')}/{listing_fingerprint(parts)}"
    if not committed_tags(spark, f"{root}/meta"):
        scan = _scan(spark, folder, parts)
        write_snapshot(scan.files, f"{root}/intake", 0)
        write_snapshot(scan.rows, f"{root}/rows", 0)
        meta = [(i, c, scan.types[c], c in scan.in_every_file) for i, c in enumerate(scan.columns)]
        write_snapshot(spark.createDataFrame(meta, "pos int, column_name string, data_type string, everywhere boolean")
                       .coalesce(1), f"{root}/meta", 0)
    meta = sorted(spark.read.parquet(snapshot_path(spark, f"{root}/meta", 0)).collect(), key=lambda r: r["pos"])
    columns = [r["column_name"] for r in meta]
    return LedgerScan(files=spark.read.parquet(snapshot_path(spark, f"{root}/intake", 0)),
                      rows=spark.read.parquet(snapshot_path(spark, f"{root}/rows", 0)),
                      columns=columns, types={r["column_name"]: r["data_type"] for r in meta},
                      in_every_file=frozenset(r["column_name"] for r in meta if r["everywhere"]))


def _scan(spark: SparkSession, folder: str, parts: DataFrame) -> LedgerScan:
    parsed = parse_parts(spark, parts)
    if parsed.strings is None:
        raise ValueError(f"no readable CSV file in {folder}")
    columns = parsed.columns
    strings = parsed.strings.checkpoint(eager=True)  # types need all values before any is cast
    types = infer_types(strings, columns)
    typed = strings.select("_file", "_line",
                                  *[cast_to(F.col(f"`{c}`"), types[c]).alias(c) for c in columns])
    everywhere = frozenset(c for i, c in enumerate(columns)
                           if all(p[i] is not None for p in parsed.positions.values()))
    return LedgerScan(files=parsed.files, rows=typed, columns=columns, types=types, in_every_file=everywhere)


def infer_types(strings: DataFrame, columns: list[str]) -> dict[str, str]:
    """bigint if every value is an integer, else double if every value is a number, else string.

    A column without values is double. One aggregate covers all columns; patterns
    are tried only on values whose first character may begin a number.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        may_be_number = F.ascii(v) <= ord("9")
        aggs += [F.count(v).alias(f"n{i}"),
                 F.count_if(may_be_number & v.rlike(INT_PATTERN) & v.try_cast(T.LongType()).isNotNull()).alias(f"i{i}"),
                 F.count_if(may_be_number & v.rlike(NUMBER_PATTERN)).alias(f"d{i}")]
    stats = strings.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        n, ints, nums = stats[f"n{i}"], stats[f"i{i}"], stats[f"d{i}"]
        out[c] = "double" if n == 0 else "bigint" if ints == n else "double" if nums == n else "string"
    return out


def cast_to(col, type_name: str):
    if type_name == "bigint":
        return col.try_cast(T.LongType())
    if type_name == "double":
        return col.try_cast(T.DoubleType())
    return col
