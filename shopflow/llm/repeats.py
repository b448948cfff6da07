"""Stretches of words that repeat periodically, such as loops in generated text, found exactly in texts of any length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import ready, slices, unused_name

#: Residues modulo PERIOD of which some two have any given difference.
COVER, PERIOD = np.array([1, 5, 11, 24, 25, 27]), 31
#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
SLICE_CHARS = 4 << 20
#: Pairs of places compared at once.
PAIRS = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def steps_into_cover() -> np.ndarray:
    """For two residues, the least step that takes both into the cover."""
    residues = np.arange(PERIOD)
    covered = np.isin((residues[:, None] + residues) % PERIOD, COVER)  # by residue and step
    return (covered[:, None] & covered).argmax(axis=2)


STEPS = steps_into_cover()


class CommonExtensions:
    """How many words from two places on are equal, for many pairs of places at once.

    Only the suffixes that begin in the difference cover are sorted, by blocks of
    PERIOD words. From any two places, a few words lead to such suffixes. The fewest
    blocks shared by neighbours between them in sorted order are what they share.
    """

    def __init__(self, words: np.ndarray):
        self.rows = len(words) // PERIOD + 1  # per residue; the last block of each reaches past the end
        self.words = np.concatenate([words, -1 - np.arange(2 * PERIOD)])  # all different, and no word is negative
        starts = COVER[:, None] + PERIOD * np.arange(self.rows)
        ranks, size = [self.number_blocks(starts)], starts.size
        while ranks[-1].max() + 1 < size:  # blocks, then 2, 4, 8 and more blocks in a row
            step = 1 << len(ranks) - 1
            next_rank = np.zeros_like(ranks[-1])
            next_rank[:, :-step] = ranks[-1][:, step:]
            ranks.append(np.unique(ranks[-1] * size + next_rank, return_inverse=True)[1].reshape(starts.shape))
        self.rank = ranks[-1].ravel()
        self.fewest = self.range_minima(self.shared_by_neighbours(ranks))

    def number_blocks(self, starts: np.ndarray) -> np.ndarray:
        """Equal numbers for equal blocks only: a hash finds them, a comparison of all words confirms them."""
        for seed in count():
            factors = np.random.default_rng(seed).integers(1 << 63, size=PERIOD, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            hashes = sum(self.words[starts + i].astype(np.uint64) * factor for i, factor in enumerate(factors))
            _, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
            alike = starts.ravel()[first][numbers].reshape(starts.shape)
            if all(np.array_equal(self.words[starts + i], self.words[alike + i]) for i in range(PERIOD)):
                return numbers.reshape(starts.shape)

    def shared_by_neighbours(self, ranks: list[np.ndarray]) -> np.ndarray:
        order = np.argsort(self.rank)
        a, b, shared = order[:-1], order[1:], np.zeros(len(order) - 1, np.int32)
        for level in range(len(ranks) - 2, -1, -1):
            step = (ranks[level].ravel()[a] == ranks[level].ravel()[b]).astype(np.int32) << level
            a, b, shared = a + step, b + step, shared + step
        return shared

    @staticmethod
    def range_minima(values: np.ndarray) -> np.ndarray:
        """In row k the least of the 2**k values from each place on."""
        table = [values]
        for level in range(len(values).bit_length() - 1):
            wider = table[-1].copy()
            half = 1 << level
            np.minimum(wider[:-half], table[-1][half:], out=wider[:-half])
            table.append(wider)
        return np.stack(table)

    def compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, up to ``most``, which is PERIOD at most."""
        equal, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for i in range(PERIOD):
            left = left[most[left] > i]
            left = left[self.words[a[left] + i] == self.words[b[left] + i]]
            if not len(left):
                break
            equal[left] = i + 1
        return equal

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = STEPS[a % PERIOD, b % PERIOD]
        equal = self.compare(a, b, steps)
        synced = np.flatnonzero(equal == steps)
        a, b = a[synced] + steps[synced], b[synced] + steps[synced]
        ranks = [self.rank[np.searchsorted(COVER, x % PERIOD) * self.rows + x // PERIOD] for x in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1  # of the largest power of two in the distance
        blocks = np.minimum(self.fewest[level, low], self.fewest[level, high - (1 << level)])
        far = PERIOD * blocks.astype(np.int64)
        equal[synced] += far + self.compare(a + far, b + far, np.full(len(a), PERIOD))
        return equal


def grid(size: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods: for each period, places so close that every long enough run has one a period before its end."""
    periods = np.arange(1, longest // LEAST_PERIODS + 1)
    spacing = (LEAST_PERIODS - 1) * periods
    counts = (size - periods - 1) // spacing + 1
    sums = np.concatenate([[0], np.cumsum(counts)])
    begin = 0
    while begin < len(periods):
        end = max(begin + 1, int(np.searchsorted(sums, sums[begin] + PAIRS, side="right")) - 1)
        some = slice(begin, end)
        nth = np.arange(sums[end] - sums[begin]) - np.repeat(sums[some] - sums[begin], counts[some])
        yield nth * np.repeat(spacing[some], counts[some]), np.repeat(periods[some], counts[some])
        begin = end


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of each run among the numbers ``words``, in order; none is longer than ``longest``."""
    if longest < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    ahead, behind, found = CommonExtensions(words), CommonExtensions(words[::-1]), []
    for at, period in grid(len(words), longest):
        equal = words[at] == words[at + period]
        at, period = at[equal], period[equal]
        before = behind(len(words) - at, len(words) - at - period)
        length = before + ahead(at, at + period) + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([at - before, length, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)  # multiples of a run's period follow it
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)]


def runs_of_texts(texts: list[bytes | None]) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words of each text and its runs. All texts are searched at once; none shares a number with another."""
    rows, numbers, number = [(text or b"").split() for text in texts], [], count()
    for row in rows:
        own: dict[bytes, int] = defaultdict(number.__next__)
        numbers.extend(map(own.__getitem__, row))
    begins = np.cumsum([0, *map(len, rows)])
    runs = find_runs(np.array(numbers, np.int64), max(map(len, rows), default=0))
    ends = np.searchsorted(runs[:, 0], begins)
    for row, begin, a, b in zip(rows, begins, ends, ends[1:]):
        yield row, [(start - int(begin), length, period) for start, length, period in runs[a:b].tolist()]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with the first period of each run only."""
    if runs:
        open_runs = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            open_runs[start + period] += 1
            open_runs[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(open_runs[:-1]) == 0)]
    return b" ".join(words)


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``runs`` and ``collapsed`` to each text.

    A run is a stretch of words that repeats with a smallest period, at least four
    times and six words long, and that no neighbouring word extends. Words end at
    ASCII white space. ``runs`` holds ``start`` (number of the first word, from 0),
    ``length`` and ``period`` of each, by start and period. ``collapsed`` is the text
    without the words that a run repeats, joined by spaces. A null or empty text has
    neither runs nor words. Columns of these names are replaced.

    The search takes n log n steps for n words, so one very long text of a single
    repeated word is as harmless as prose.
    """
    ready(docs)

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, collapsed = [], []
            for part in slices(texts.to_pylist(), SLICE_CHARS):
                for words, found in runs_of_texts(part):
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                    collapsed.append(collapse(words, found))
            yield pa.StructArray.from_arrays([pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             ["runs", "collapsed"])

    both = unused_name(docs, "repeats")
    return docs.withColumn(both, search(F.col(text).cast("binary"))) \
        .withColumns({"runs": F.col(f"{both}.runs"), "collapsed": F.col(f"{both}.collapsed")}).drop(both)


def strongest_run(runs: Column) -> Column:
    """The run with most periods, compared as exact fractions; the first of equals, null if there is none."""
    def compare(a: Column, b: Column) -> Column:
        longer = b.length * a.period - a.length * b.period
        return F.when(longer != 0, F.signum(longer)).when(a.start != b.start, F.signum(a.start - b.start)) \
            .otherwise(F.signum(a.period - b.period)).cast("int")

    return F.get(F.array_sort(runs, compare), F.lit(0))


def run_report(docs: DataFrame) -> DataFrame:
    """Per text: the number of runs, the strongest one, and SHA-256 digests of all runs and of the collapsed text."""
    runs = F.col("runs")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return with_runs(docs.select("doc_id", "text")).withColumn("top", strongest_run(runs)).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
