"""Finding benchmark passages in documents, also after small edits.

So many edits leave at least one of one more parts of a passage as it was. Texts
are searched for all these parts, and edit distances then decide.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, ready, slices, stored, unused_name

#: Places where an item may begin, and words compared there, that are held at once.
PLACES_AT_ONCE, WORDS_AT_ONCE = 1 << 18, 1 << 20
#: Benchmark items searched for at once: what a worker holds. More items take more scans of the documents.
BLOCK_ITEMS = 20_000
SLICE_CHARS = 4 << 20
#: Everything in ASCII but letters and digits separates words.
SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: So do the spaces, punctuation and symbols of other scripts.
OTHER_SEPARATORS = re.compile("[" + "".join(c for c in map(chr, range(128, 0x10000)) if unicodedata.category(c)[0] in "ZPS")
                              + "\U0001f000-\U0001faff]+")
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese don't part words by spaces: each character counts as one.
UNSPACED = re.compile("([\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")


def split_words(text: str | None) -> list[bytes]:
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", OTHER_SEPARATORS.sub(" ", text))
    return text.encode("utf-8", "surrogatepass").translate(SEPARATORS).split()


def fewest_edits(item: list[int], words: list[int]) -> int:
    """The smallest number of word edits that turn the item into some stretch of ``words``, a column at a time in bits."""
    last, every = 1 << len(item) - 1, (1 << len(item)) - 1
    where = defaultdict(int)
    for i, word in enumerate(item):
        where[word] |= 1 << i
    up, down, edits, fewest = every, 0, len(item), len(item)
    for word in words:
        same = where.get(word, 0)
        level = (((same & up) + up) ^ up) | same
        higher, lower = down | ~(level | up) & every, up & level
        edits += bool(higher & last) - bool(lower & last)
        fewest = min(fewest, edits)
        higher, lower = higher << 1, lower << 1
        up, down = (lower | ~(same | down | higher)) & every, higher & (same | down)
    return fewest


def stretch_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """A number for each stretch of ``size`` word ids, the same for equal stretches."""
    count = max(0, len(ids) - size + 1)
    keys = np.zeros(count, np.uint64)
    for i in range(size):
        keys = (keys + ids[i:i + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys


class Seeds:
    """The parts of items that have one size, by their keys: the items they are from, and how far into them they begin."""

    BITS = 22

    def __init__(self, keys: np.ndarray, items: np.ndarray, offsets: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.items, self.offsets = keys[order], items[order], offsets[order]
        self.marks = np.zeros(1 << self.BITS, bool)  # rules out most places before the search
        self.marks[keys >> np.uint64(64 - self.BITS)] = True

    def places(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where the keys have a seed, the seed's item, and where this item would begin."""
        at = np.flatnonzero(self.marks[keys >> np.uint64(64 - self.BITS)])
        first, last = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        at, first, n = at[last > first], first[last > first], (last - first)[last > first]
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(n) // PLACES_AT_ONCE)) + 1):
            before = np.cumsum(n[some]) - n[some]
            seeds = np.arange(n[some].sum()) + np.repeat(first[some] - before, n[some])
            where = np.repeat(at[some], n[some])
            yield where, self.items[seeds], where - self.offsets[seeds]


class PassageIndex:
    """Searches texts for benchmark items within ``max_edits`` word edits per item word, none under ``min_words`` words.

    An item is cut into one more part than it may have edits, so every copy within
    the limit holds one of the parts unchanged. Where a text has such a part, the
    item's other words are looked for as far from it as edits may have moved them.
    Only where enough are found are the edits counted.
    """

    def __init__(self, items: list[tuple[int, str]], max_edits: float, min_words: int):
        split = [(item_id, split_words(text)) for item_id, text in items]
        split = [(item_id, words) for item_id, words in split if words]
        self.word_ids = {w: i + 1 for i, w in enumerate(sorted({w for _, words in split for w in words}))}
        self.items = [(item_id, [self.word_ids[w] for w in words]) for item_id, words in split]
        self.max_edits, self.min_words = max_edits, min_words
        self.sizes = np.array([len(ids) for _, ids in self.items], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.words = np.array([w for _, ids in self.items for w in ids], np.int64)
        parts = defaultdict(list)
        for i, n in enumerate(self.sizes.tolist()):
            count = self.allowed(n) + 1
            parts[n // count] += [(i, part * n // count) for part in range(count)]
        self.seeds = {}
        for size, found in parts.items():
            of_items, offsets = np.array(found, np.int64).T
            self.seeds[size] = Seeds(stretch_keys(self.words, size)[self.begins[of_items] + offsets], of_items, offsets)

    def allowed(self, n: int) -> int:
        return min(int(n * self.max_edits), n - 1) if n >= self.min_words else 0

    def find(self, texts: list[str | None]) -> list[list[tuple[int, int]]]:
        """For each text, the items found in it and their fewest edits."""
        known = self.word_ids.get
        words = [[known(w, 0) for w in split_words(t)] + [0] for t in texts]  # 0 also parts the texts
        starts = np.cumsum([0, *map(len, words)])
        ids = np.fromiter((w for part in words for w in part), dtype=np.int64, count=starts[-1])
        found = defaultdict(set)
        for size, seeds in self.seeds.items():
            for where, items, begins in seeds.places(stretch_keys(ids, size)):
                alike = self._alike(ids, items, begins)
                of_texts = np.searchsorted(starts, where[alike], side="right") - 1
                for text, i, begin in zip(of_texts.tolist(), items[alike].tolist(), begins[alike].tolist()):
                    found[text, i].add(begin)
        result: list[list[tuple[int, int]]] = [[] for _ in texts]
        for (text, i), begins in sorted(found.items()):
            item_id, item = self.items[i]
            regions = self._regions(sorted(begins), len(item), starts[text:text + 2])
            edits = min(fewest_edits(item, ids[a:b].tolist()) for a, b in regions)
            if edits <= self.allowed(len(item)):
                result[text].append((item_id, edits))
        return result

    def _alike(self, ids: np.ndarray, items: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Which of the items have all but the allowed number of their words near the places where these would be."""
        alike, sizes = np.zeros(len(items), bool), self.sizes[items]
        for n in np.unique(sizes).tolist():
            of_size, most = np.flatnonzero(sizes == n), self.allowed(n)
            for some in np.split(of_size, range(WORDS_AT_ONCE // n + 1, len(of_size), WORDS_AT_ONCE // n + 1)):
                wanted = self.words[self.begins[items[some], None] + np.arange(n)]
                places, same = begins[some, None] + np.arange(n), np.zeros(wanted.shape, bool)
                for moved in range(-most, most + 1):
                    same |= ids.take(places + moved, mode="clip") == wanted
                alike[some] = same.sum(axis=1) >= n - most
        return alike

    def _regions(self, begins: list[int], n: int, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of the text around the windows, joined where they overlap."""
        margin, first = self.allowed(n), begins[0]
        for begin, following in zip(begins, [*begins[1:], None]):
            if following is None or following > begin + n + 2 * margin:
                yield max(int(bounds[0]), first - margin), min(int(bounds[1]), begin + n + margin)
                first = following


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, out: str = "items", max_edits: float = 0.2,
                         min_words: int = 5) -> DataFrame:
    """Adds the benchmark items that a document holds, as an array of ``item_id, edits``.

    ``benchmark`` has ``item_id`` and ``text``. An item is found where a stretch of
    the document turns into it by at most ``max_edits`` word edits per item word;
    case and punctuation don't matter. All such copies are found. Items under
    ``min_words`` words are found only as exact copies. In scripts without spaces
    each character is a word. A null or empty text holds none.

    Items are searched for in blocks of bounded size. Each block but the last is done and
    its finds are stored before the next one, so workers hold the index of one block.
    """
    spark = ready(docs)
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").distinct()
        index = PassageIndex([(r.item_id, r.text) for r in part.orderBy("item_id", "text").collect()],
                             max_edits, min_words)
        known = spark.sparkContext.broadcast(index)
        found = _finder(known)(F.col("text"))
        docs = docs.withColumn(out, F.concat(out, found) if block else found)
        if block < blocks - 1:
            docs = stored(docs)
            known.unpersist()
    return docs


def _finder(known):
    @F.pandas_udf("array<struct<item_id long, edits int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for part in slices(texts.tolist(), SLICE_CHARS):
                yield pd.Series([[{"item_id": i, "edits": e} for i, e in items] for items in known.value.find(part)],
                                dtype=object)

    return find


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    items = unused_name(docs, "items")
    return with_benchmark_items(docs, benchmark, items).where(F.size(items) == 0).drop(items)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in ``documents``: the document, the item and the word edits between them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_benchmark_items(docs, read_table(spark, folder, "benchmark")) \
        .select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.*")
