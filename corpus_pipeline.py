"""From raw documents to token ids for training a language model.

Stages run one after the other, each on all that the one before kept and wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import bpe, common, decontaminate, line_dedup, quality, simhash


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality network, trained on the ``labels`` table, rejects."""
    return quality.keep_good(docs, common.read_table(spark, folder, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that five or more documents share from all but the last of them."""
    return line_dedup.dedupe_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the ``benchmark`` table."""
    return decontaminate.drop_contaminated(docs, common.read_table(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text and the text they decode to, beside its id, language and source."""
    encoded = bpe.with_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "lang", "source", "ids", "decoded")


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder."""
    docs = common.read_table(spark, folder, "documents")
    common.ready(docs)
    for _, stage in STAGES:
        docs = common.stored(stage(spark, docs, folder))
    return docs
