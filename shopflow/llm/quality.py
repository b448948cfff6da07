"""Text quality from the bytes alone, by a small convolutional network in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, ready, unused_name

#: Bytes that a filter sees, filters, hidden units, bytes of a block; a chunk is two neighbouring blocks.
WIDTH, FILTERS, HIDDEN, BLOCK = 5, 32, 16, 256
#: Blocks whose filter outputs are in memory at once.
BLOCKS_AT_ONCE = 32


@dataclass
class ByteNetwork:
    """Filters over all bytes, the largest output of each per chunk, one probability per text.

    A text is cut into overlapping chunks that cover all of it. The outputs of
    the filters within a chunk are max-pooled and go through a hidden layer,
    with the chunk's length beside them, to a score; the length-weighted mean of
    the scores is the log-odds of the text.
    """

    filters: np.ndarray  # (WIDTH, 256, FILTERS): what a byte at a place adds to a filter
    bias: np.ndarray
    hidden: np.ndarray  # (FILTERS + 2, HIDDEN), with rows for the length and a constant
    out: np.ndarray  # (HIDDEN + 1,), with a constant last

    @classmethod
    def fresh(cls, seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.standard_normal(shape, dtype=np.float32)
        return cls(0.3 * normal(WIDTH, 256, FILTERS), np.zeros(FILTERS, np.float32),
                   normal(FILTERS + 2, HIDDEN) / np.float32(FILTERS**0.5), 0.3 * normal(HIDDEN + 1))

    def pool(self, text: bytes, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The largest output of each filter in each block, and where it is if asked for."""
        n = max(1, -(-len(text) // BLOCK))
        codes = np.zeros(n * BLOCK + WIDTH - 1, dtype=np.uint8)
        codes[:len(text)] = np.frombuffer(text, dtype=np.uint8)
        top, where = np.empty((n, FILTERS), np.float32), np.empty((n, FILTERS), np.int64) if places else None
        for at in range(0, n, BLOCKS_AT_ONCE):
            to = min(n, at + BLOCKS_AT_ONCE)
            start, end = at * BLOCK, to * BLOCK
            sums = self.filters[0].take(codes[start:end], axis=0)
            for k in range(1, WIDTH):
                sums += self.filters[k].take(codes[start + k:end + k], axis=0)
            sums = sums.reshape(to - at, BLOCK, FILTERS)
            if places:
                best = sums.argmax(axis=1)
                where[at:to] = best + (np.arange(at, to) * BLOCK)[:, None]
                top[at:to] = np.take_along_axis(sums, best[:, None], axis=1)[:, 0]
            else:
                top[at:to] = sums.max(axis=1)
        return top, where

    def chunks(self, top: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs of the hidden layer per chunk, its weight, and which of its two blocks each maximum is in."""
        first, second = (top[:-1], top[1:]) if len(top) > 1 else (top, top)
        ends = np.minimum(length, (np.arange(len(first)) + 2) * BLOCK)
        sizes = (ends - np.arange(len(first)) * BLOCK).astype(np.float32) / (2 * BLOCK)
        pooled = np.maximum(np.maximum(first, second) + self.bias, 0)
        inputs = np.column_stack([pooled, sizes, np.ones_like(sizes)])
        return inputs, (sizes + 1e-6) / (sizes + 1e-6).sum(), second > first

    def score(self, text: bytes) -> float:
        inputs, weights, _ = self.chunks(self.pool(text)[0], len(text))
        units = np.maximum(inputs @ self.hidden, 0)
        return float(1 / (1 + np.exp(-np.clip(weights @ (units @ self.out[:-1]) + self.out[-1], -30, 30))))

    def gradients(self, text: bytes, label: float) -> list[np.ndarray]:
        """Of the log loss, by filters, bias, hidden and out."""
        top, where = self.pool(text, places=True)
        inputs, weights, in_second = self.chunks(top, len(text))
        units = np.maximum(inputs @ self.hidden, 0)
        log_odds = weights @ (units @ self.out[:-1]) + self.out[-1]
        error = np.float32(1 / (1 + np.exp(-np.clip(log_odds, -30, 30))) - label)
        by_unit = error * weights[:, None] * self.out[:-1] * (units > 0)
        by_filter = (by_unit @ self.hidden[:FILTERS].T) * (inputs[:, :FILTERS] > 0)
        block = np.arange(len(inputs))[:, None] + (in_second if len(top) > 1 else 0)
        at = np.take_along_axis(where, block, axis=0)
        codes = np.zeros(len(top) * BLOCK + WIDTH - 1, dtype=np.uint8)
        codes[:len(text)] = np.frombuffer(text, dtype=np.uint8)
        filters = np.zeros_like(self.filters)
        for k in range(WIDTH):
            np.add.at(filters[k], (codes[at + k], np.arange(FILTERS)[None, :]), by_filter)
        return [filters, by_filter.sum(axis=0), inputs.T @ by_unit, np.append(error * (weights @ units), error)]


def train(texts: list[bytes], labels: list[int], steps: int = 1500, batch: int = 16, rate: float = 3e-3,
          seed: int = 0) -> ByteNetwork:
    """Fits the network by Adam on whole texts; the result depends only on the rows, their order and the seed."""
    network, rng = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    weights = [network.filters, network.bias, network.hidden, network.out]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    while step < steps:
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows, step = order[at:at + batch], step + 1
            found = [network.gradients(texts[i], labels[i]) for i in rows]
            for w, m, s, parts in zip(weights, means, squares, zip(*found)):
                g = np.sum(parts, axis=0) / len(rows)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * max(0.0, 1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return network


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 3000, longest: int = 50_000) -> ByteNetwork | None:
    """A network trained on labelled documents that are not held out, or None if there are none.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Training takes whole
    texts of at most ``longest`` characters, from ``rows`` labels chosen by a hash
    of the id: a bounded sample, which the driver holds.
    """
    spread = F.xxhash64("doc_id")
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()) \
        .groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(spread, "doc_id").limit(rows)
    texts = docs.where(F.length("text") <= longest).select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").orderBy(spread, "doc_id", "text").limit(rows).collect()
    return train([bytes(r.text) for r in sample], [int(r.quality) for r in sample]) if sample else None


def with_quality(docs: DataFrame, network: ByteNetwork | None, out: str = "score") -> DataFrame:
    """Adds the probability that a text is of good quality, read from all its bytes.

    A null text counts as empty. Without a network every text scores 0.5.
    """
    known = ready(docs).sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([known.value.score(t or b"") if known.value else 0.5 for t in texts], dtype="float64")

    return docs.withColumn(out, score(F.col("text").cast("binary")))


def keep_good(docs: DataFrame, labels: DataFrame, at_least: float = 0.3) -> DataFrame:
    """The documents that score at least ``at_least``, all columns kept."""
    score = unused_name(docs, "score")
    return with_quality(docs, fit_quality(docs, labels), score).where(F.col(score) >= at_least).drop(score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and decision per row of ``documents``, trained on ``labels`` that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    network = fit_quality(docs, read_table(spark, folder, "labels"))
    return with_quality(docs, network).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))
