"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint is the bitwise majority of the hashes of a text's word shingles,
so texts that share most shingles get fingerprints that differ in few bits.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.common import read_table, ready, stored, unused_name
from shopflow.llm.components import connected_components

#: Hashes whose bits are added up in one byte each, and how many such sums are made at once.
BYTE_SUM, SUMS = 255, 256


def _ones(hashes: bytes) -> np.ndarray:
    """How often each of the 64 bits is set in the hashes, first bit first."""
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
    bits = np.pad(bits, ((0, -len(bits) % BYTE_SUM), (0, 0)))
    return bits.reshape(-1, BYTE_SUM, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    Letters A-Z count as lower case and words end at ASCII white space. A text
    of fewer words than a shingle has one shingle, the whole sequence; a text
    without words has fingerprint zero. Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    total, ones = 0, np.zeros(64, dtype=np.int64)
    while block := [xxhash.xxh64_digest(s, seed) for s in islice(shingles, BYTE_SUM * SUMS)]:
        total += len(block)
        ones += _ones(b"".join(block))
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


@F.pandas_udf(T.LongType())
def _fingerprints(texts: pd.Series, shingle_words: pd.Series) -> pd.Series:
    found = [fingerprint(t, n) for t, n in zip(texts, shingle_words)]
    return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))


def simhash_column(text: str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number of the same bits."""
    return _fingerprints(F.col(text), F.lit(shingle_words))


def near_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one column of distinct 64-bit numbers. Each is cut in
    two halves; two fingerprints within the distance have a half within
    ``max_bits // 2`` bits. So one table per half holds every fingerprint by
    the value of that half, each fingerprint asks for all values in the small
    ball around its own, and whole distances decide about what is found.
    The tables are sorted and merged: one that is broadcast takes many times the
    size of its file in Spark's driver.
    """
    radius = max_bits // 2
    flips = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(32), n)]
    masks = F.array(*[F.lit(m).cast("long") for m in flips])
    one = fingerprints.toDF("fp")
    high, low = F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    halves = F.explode(F.array(F.struct(F.lit(0).alias("half"), high.alias("value")),
                               F.struct(F.lit(1).alias("half"), low.alias("value"))))
    table = one.select("fp", halves.alias("at")).select(F.col("fp").alias("b"), "at.half", "at.value")
    asked = one.select("fp", halves.alias("at")).select("fp", "at.*", F.explode(masks).alias("mask")) \
        .select(F.col("fp").alias("a"), "half", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    found_before = (F.col("half") == 1) & (F.bit_count(F.shiftrightunsigned(differing, 32)) <= radius)
    return asked.join(table.hint("merge"), ["half", "value"]) \
        .where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits) & ~found_before).select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, fp, the group's root fingerprint and its smallest doc_id."""
    ready(docs)
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                              simhash_column("text", shingle_words).alias("fp")))
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("smallest")))
    linked = connected_components(near_pairs(distinct.select("fp"), max_bits))
    rooted = stored(distinct.join(linked.hint("merge"), F.col("fp") == F.col("node"), "left")
                    .select("fp", "smallest", F.coalesce("component", "fp").alias("root")))
    names = stored(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")))
    grouped = stored(rooted.join(names.hint("merge"), "root").select("fp", "root", "component_id"))
    return rows.join(grouped.hint("merge"), "fp")


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of documents linked, directly or through others, by near fingerprints.

    Returns ``doc_id, fingerprint, component_id`` per row of ``docs``: the
    fingerprint as 16 hexadecimal digits and the smallest ``doc_id`` of the
    group. Equal fingerprints are compared once, however many texts have them.
    Null texts count as empty. Rows without a ``doc_id`` are grouped too; a
    group of only such rows has a null ``component_id``.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each near-duplicate group: of its smallest ``doc_id``, all columns kept.

    A row stays with a null ``doc_id`` only if its group has no other. Where
    several texts share the smallest ``doc_id``, one of them stays.
    """
    first = stored(_grouped(docs, shingle_words, max_bits).groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("row")).select("row.doc_id", "row.text_key"))
    key = unused_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(first["doc_id"]) & (keyed[key] == first["text_key"])
    return keyed.join(first.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, by 3-word shingles and at most 3 differing bits."""
    return simhash_components(read_table(spark, folder, "documents"))
