"""Removal of lines that many documents share, such as menus, notices and licence texts."""

from __future__ import annotations

from hashlib import md5

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.common import read_table, ready, stored, unused_name

BLANKS = b" \t\n\v\f\r"
CLEANED = T.StructType().add("kept", T.BinaryType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType())


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A digest of the line without outer ASCII white space and with A-Z lower-cased; None if it is short."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return md5(line, usedforsecurity=False).digest()


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _line_keys(texts: pd.Series, min_chars: pd.Series) -> pd.Series:
    return pd.Series([list({line_key(x, n) for x in (t or b"").split(b"\n")} - {None})
                      for t, n in zip(texts, min_chars)], dtype=object)


@F.pandas_udf(CLEANED)
def _without_lines(texts: pd.Series, dropped: pd.Series, min_chars: pd.Series) -> pd.DataFrame:
    def clean(text: bytes | None, keys, n: int) -> tuple:
        lines = (text or b"").split(b"\n")
        if keys is None:
            return text or b"", len(lines), 0
        keys = set(keys)
        kept = [x for x in lines if line_key(x, n) not in keys]
        return b"\n".join(kept), len(lines), len(lines) - len(kept)

    return pd.DataFrame([clean(*row) for row in zip(texts, dropped, min_chars)],
                        columns=["kept", "n_lines", "n_dropped"])


def dedupe_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drops lines found in many documents, except in the last document that has them.

    A line of at least ``min_chars`` characters, compared without outer white
    space and with A-Z lower-cased, goes if at least ``min_docs`` different
    ``doc_id`` hold it; the largest of these keeps all its copies. The other
    lines stay in order. Returns the rows of ``docs`` with ``text`` replaced and
    ``n_lines`` (before) and ``n_dropped`` added, replacing columns of these names.

    A null or empty text is one empty line. Rows with one ``doc_id`` count as one
    document; rows without it count for no line and keep all of theirs.

    Only digests of lines are grouped, pre-aggregated by task and document, so a
    line that every document has is no large group anywhere. Texts are shuffled once,
    to meet the list of their shared lines, which no task has to hold whole.
    """
    ready(docs)
    held = stored(docs.where(F.col("doc_id").isNotNull())
                  .select("doc_id", F.explode(_line_keys(F.col("text").cast("binary"), F.lit(min_chars))).alias("line"))
                  .distinct())
    shared = stored(held.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
                    .where(F.col("n") >= min_docs).select("line", "keeper"))
    key, lines = unused_name(docs, "line_doc_id"), unused_name(docs, "lines_to_drop")
    drop = stored(held.join(shared, "line").where("doc_id != keeper")
                  .groupBy(F.col("doc_id").alias(key)).agg(F.collect_list("line").alias(lines)))
    result = unused_name(docs, "cleaned_lines")
    cleaned = docs.join(drop.hint("merge"), F.col("doc_id") == F.col(key), "left") \
        .withColumn(result, _without_lines(F.col("text").cast("binary"), lines, F.lit(min_chars)))
    kept = {"text": F.col(f"{result}.kept").cast("string"), "n_lines": F.col(f"{result}.n_lines"),
            "n_dropped": F.col(f"{result}.n_dropped")}
    return cleaned.withColumns(kept).drop(key, lines, result)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per row of ``documents``: lines before, lines dropped and the SHA-256 of the text that stays."""
    return dedupe_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
