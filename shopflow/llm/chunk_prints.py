"""Document fingerprints from content-defined chunks, which survive insertions and moves of text."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.common import parts_for, read_table, ready

#: Bytes of a chunk: at least, usually, at most. The last chunk of a text may be shorter.
LEAST, NORMAL, MOST = 8, 28, 128
#: Bits of the rolling hash that must be zero at a cut: more before the usual size, fewer after it.
STRICT, LOOSE = np.uint32(0b111111 << 26), np.uint32(0b111 << 29)
#: One random number per byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)
#: Hexadecimal digits of a chunk in a fingerprint: its hash, then its length.
HASH_DIGITS, LENGTH_DIGITS = 10, 2
DIGITS = HASH_DIGITS + LENGTH_DIGITS
COMPARED = T.StructType().add("fingerprint", T.StringType()).add("edited_fingerprint", T.StringType()) \
    .add("near_edited", T.DoubleType()).add("near_next", T.DoubleType())
#: Texts compared at once.
ROWS = 500
#: Texts are sorted in ranges of ids: so many per part of so many bytes, which evens out the tasks that get them.
RANGES_PER_PART, PART_BYTES = 8, 64 << 20


def gear_hashes(text: bytes) -> np.ndarray:
    """At each byte, the sum of the gear numbers of the last 32 bytes, each shifted left by its age."""
    sums = GEAR[np.frombuffer(text, dtype=np.uint8)]
    for age in (1, 2, 4, 8, 16):  # from sums over ``age`` bytes to sums over twice as many
        sums[age:] += sums[:-age] << np.uint32(age)
    return sums


def cuts(text: bytes) -> list[int]:
    """Ends of the chunks. Each depends only on the bytes near it and on the cut before."""
    hashes = gear_hashes(text)
    strict = (np.flatnonzero((hashes & STRICT) == 0) + 1).tolist()
    loose = (np.flatnonzero((hashes & LOOSE) == 0) + 1).tolist()
    ends, start, n = [], 0, len(text)
    while n - start > LEAST:
        end = min(start + MOST, n)
        i = bisect_left(strict, start + LEAST)
        if i < len(strict) and strict[i] < start + NORMAL:
            end = min(end, strict[i])
        else:
            i = bisect_left(loose, start + NORMAL)
            if i < len(loose):
                end = min(end, loose[i])
        ends.append(end)
        start = end
    return ends + [n] * (start < n)


def chunk_fingerprint(text: str | None) -> str:
    """Hash and length of each chunk in order, in hexadecimal digits; empty for an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    ends = cuts(data)
    return "".join([f"{xxhash.xxh64_hexdigest(data[a:b])[:HASH_DIGITS]}{b - a:0{LENGTH_DIGITS}x}"
                    for a, b in zip([0, *ends], ends)])


def contained(a: str, b: str) -> float:
    """The share of the text of fingerprint ``a``, by the length of its distinct chunks, that ``b`` has too.

    An empty text is contained in an empty one only.
    """
    if a == b:
        return 1.0
    chunks = {a[i:i + DIGITS] for i in range(0, len(a), DIGITS)}
    shared = chunks & {b[i:i + DIGITS] for i in range(0, len(b), DIGITS)}
    return _length(shared) / _length(chunks) if shared else 0.0


def _length(chunks: set[str]) -> int:
    return sum(int(c[HASH_DIGITS:], 16) for c in chunks)


@F.arrow_udf(COMPARED)
def _compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for begin in range(0, len(batch), ROWS):  # few at a time: fingerprints are about as long as their texts
            rows = batch.slice(begin, ROWS)
            own, edited, following = ([chunk_fingerprint(t.as_py()) for t in rows.field(i)] for i in range(3))
            yield pa.StructArray.from_arrays(
                [pa.array(own, pa.string()), pa.array(edited, pa.string()), pa.array(map(contained, own, edited), pa.float64()),
                 pa.array(map(contained, own, following), pa.float64())],
                ["fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with ``next_text``, the text of the next larger ``doc_id``; the first follows the last.

    Rows with one ``doc_id`` follow each other by a hash of the text; rows
    without it come last. Texts are shuffled once, into ranges of ids; each range
    also gets a copy of the row that begins the next one.
    """
    spark = ready(docs)
    parts = RANGES_PER_PART * parts_for(docs, PART_BYTES)
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan")))
    ids = docs.select("doc_id", number.alias("id"))
    inner = sorted({*ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.25 / parts)} or {0.0})
    ranges = Bucketizer(splits=[-float("inf"), *inner, float("inf")], inputCol="id", outputCol="range",
                        handleInvalid="keep")
    begins = sorted(ranges.transform(ids).groupBy("range")
                    .agg(F.min("doc_id").alias("first")).collect())
    before = [(row.first, begins[i - 1].range) for i, row in enumerate(begins)]
    copies = spark.createDataFrame(before, T.StructType().add("first", docs.schema["doc_id"].dataType)
                                   .add("range_before", T.DoubleType()))
    placed = ranges.transform(docs.select("doc_id", "text", number.alias("id"))) \
        .join(F.broadcast(copies), F.col("doc_id").eqNullSafe(F.col("first")), "left")
    own = F.struct(F.lit(False).alias("copy"), F.col("range").alias("range"))
    copy = F.struct(F.lit(True).alias("copy"), F.col("range_before").alias("range"))
    rows = placed.select("doc_id", "text", F.explode(F.array_compact(F.array(
        own, F.when(F.col("range_before").isNotNull(), copy)))).alias("at")).select("doc_id", "text", "at.*")
    order = Window.partitionBy("range").orderBy("copy", F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return rows.withColumn("next_text", F.lead("text").over(order)).where("NOT copy").drop("copy", "range")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: the second half of each text replaced by the start of the next text."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left("next_text", half))
    return with_next_text(docs).withColumn("edited", edited) \
        .withColumn("compared", _compare(F.struct("text", "edited", "next_text"))).select(
            "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "compared.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of edited copies, with how much of each text they find again."""
    return compare_with_next(read_table(spark, folder, "documents"))
