"""Exact token counts of texts under a byte-level BPE vocabulary, without encoding most of them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.common import read_table, ready
from shopflow.llm.pretokens import Splitter, to_bytes, to_letters

#: What the vocabulary's tokenizer splits a text into before it merges.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Counts of merged pieces that a worker keeps at most; beyond it, it starts anew.
KEPT_COUNTS = 500_000


def whole_tokens(definition: str) -> list[str]:
    """The vocabulary strings that are text and that the merges join into one token.

    A string may be in the vocabulary and yet never result from the merges on
    its own, so each is encoded once, ahead of all texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    whole = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        if token not in special and len(tokenizer.model.tokenize(token)) == 1:
            try:
                whole.append(to_bytes(token).decode("utf-8"))
            except UnicodeDecodeError:
                continue  # part of a character: no piece of a text
    return whole


class PieceCounts(dict):
    """Tokens per piece: one for the proven pieces, merged on demand for the rest."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        self.whole = dict.fromkeys(whole, 1)
        self.model = tokenizer.model
        super().__init__(self.whole)

    def __missing__(self, piece: str) -> int:
        if len(self) - len(self.whole) >= KEPT_COUNTS:
            self.clear()
            self.update(self.whole)
        n = self[piece] = len(self.model.tokenize(to_letters(piece)))
        return n


class TokenCounter:
    def __init__(self, definition: str, whole: list[str]):
        tokenizer = Tokenizer.from_str(definition)
        self.splitter, self.counts = Splitter(tokenizer, PIECES), PieceCounts(tokenizer, whole)

    def count(self, text: str | None) -> int:
        return sum(1 if special is not None else sum(map(self.counts.__getitem__, pieces))
                   for special, pieces in self.splitter.parts(text or ""))


@lru_cache(1)
def _counter(definition: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(definition, list(whole))


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each whole text, as the ``tokenizers`` library would encode it.

    ``tokenizer_file`` is a byte-level BPE definition (.json). Special tokens
    written inside a text count as one token each, none are added at its ends.
    A null text has none. A column named ``out`` is replaced.
    """
    spark = ready(docs)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    known = spark.sparkContext.broadcast((definition, tuple(whole_tokens(definition))))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(*known.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(out, count(F.col(text)))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens per row of ``documents``, and whether the tokens exceed a context of ``limit``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_token_counts(docs, path).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                                "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
