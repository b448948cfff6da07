"""An n-gram language model of a corpus: interpolated modified Kneser-Ney, counted in Spark.

The model is a folder of sorted hash arrays, which workers map into memory to
score texts. Neither the driver nor a task ever holds all of it.

Words are counted first and get numbers. Counts of word sequences then go down
from the longest ones: each step merges the sequences of one length, stores them,
and passes on how many different words precede their endings.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, ready, slices
from shopflow.session import work_dir

#: Hashes of the places before the first word and after the last one. They differ in a high bit, as low ones
#: aren't stored. The first is the smallest of all, so its number is 0, too.
START, END = 0, 1 << 63
SLICE_CHARS = 8 << 20
#: Bytes of text whose word sequences one file holds.
PART_BYTES = 8 << 20
#: Words whose ids a worker keeps between slices.
KEPT_WORDS = 1_000_000
#: What steps pass on: packed numbers for one part. ``grams`` are word sequences with their counts,
#: ``contexts`` keys of frequent sequences with the counts of what follows them, ``types`` sums for the whole model.
PACKED = "part int, kind string, level int, n int, data binary"
#: Counts of what follows a context: all, and types seen once, twice and more often.
FOLLOWERS = 4
#: Sums per length of sequences: types with counts of 1, 2, 3 and 4, of 3 or more, and the total.
SUMS = 6


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder of Spark's, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def pack(numbers: np.ndarray) -> bytes:
    """Compresses rows of numbers byte by byte: most of their high bytes are zero."""
    planes = np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(*numbers.shape, 8)
    return pa.compress(planes.transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, rows: int, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, rows * n * 8, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(rows, 8, n).transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def unpack_all(frame: pd.DataFrame, kind: str, rows: int) -> np.ndarray:
    """All packed numbers of a kind, side by side."""
    found = frame[frame["kind"] == kind]
    return np.concatenate([np.zeros((rows, 0), np.int64), *(unpack(d, rows, n) for d, n in zip(found["data"], found["n"]))],
                          axis=1)


def next_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word.astype(np.uint64) + np.uint64(1)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def gram_keys(words: np.ndarray) -> np.ndarray:
    """A hash for each column of word numbers."""
    return reduce(next_key, words, np.zeros(words.shape[1], np.uint64))


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in ascending order, and where each different key begins there."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1]]))


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, a place of each, and the sums of each row of counts."""
    order, begins = sort_keys(keys)
    places = order[begins]
    return keys[places], places, np.add.reduceat(counts[:, order], begins, axis=1, dtype=np.int64)


def by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, with the places where it does, in order."""
    order = np.argsort(parts.astype(np.uint16) if len(parts) and parts.max() < 1 << 16 else parts, kind="stable")
    begins = np.flatnonzero(np.diff(parts[order], prepend=-1))
    yield from zip(parts[order[begins]].tolist(), np.split(order, begins[1:]))


class Table:
    """Counts by key, in arrays that can lie in a mapped file.

    Keys are sorted. Their first bits tell where to search, the next 32 are stored.
    Counts take a byte; larger ones are listed apart.
    """

    def __init__(self, arrays: list[np.ndarray]):
        (self.starts, self.keys), self.counts = arrays[:2], arrays[2:]
        self.bits = len(self.starts).bit_length() - 1
        self.steps = int(np.diff(self.starts).max()).bit_length()

    @staticmethod
    def types(counts: int) -> list[type]:
        return [np.uint32, np.uint32, *[np.uint8, np.uint32, np.int64] * counts]

    @staticmethod
    def arrays(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        bits = max(1, len(keys).bit_length() - 3)
        sizes = np.bincount((keys >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        arrays = [np.cumsum([0, *sizes]), (keys >> np.uint64(32 - bits)).astype(np.uint32)]
        for row in counts:
            large = np.flatnonzero(row >= 255)
            arrays += [np.minimum(row, 255).astype(np.uint8), large, row[large]]
        return arrays

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted key its place, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        group, key = (wanted >> np.uint64(64 - self.bits)).astype(np.int64), (wanted >> np.uint64(32 - self.bits)).astype(np.uint32)
        low, end = self.starts[group].astype(np.int64), self.starts[group + 1].astype(np.int64)
        high = end
        for _ in range(self.steps):
            middle = (low + high) >> 1
            less = (self.keys.take(middle, mode="clip") < key) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        return low, (low < end) & (self.keys.take(low, mode="clip") == key)

    def values(self, places: np.ndarray) -> Iterator[np.ndarray]:
        for small, large, counts in zip(*[iter(self.counts)] * 3):
            found = small[places].astype(np.int64)
            above = np.flatnonzero(found == 255)
            found[above] = counts[np.searchsorted(large, places[above])]
            yield found


@lru_cache(20_000)
def mapped(folder: str, name: str, counts: int) -> Table | None:
    """A table mapped into memory; None if there is no such file.

    A file in a store that can't be mapped is copied to a local one, which ends with its mapping.
    """
    store, path = open_store(f"{folder}/{name}")
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
            while block := source.read(1 << 20):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    types = Table.types(counts)
    at, arrays = 8 * len(types), []
    for length, kind in zip(data[:at].view(np.int64).tolist(), types):
        arrays.append(np.frombuffer(data, kind, length, at))
        at += -(-length * np.dtype(kind).itemsize // 8) * 8
    return Table(arrays)


@dataclass(frozen=True)
class Layout:
    """Which of ``parts`` files has a word or a sequence of words.

    Sequences lie with all others that have the same context, the words before the
    last one, so that a context's followers are counted in one task. Where a
    context has only frequent words, they are spread.
    """

    folder: str
    parts: int

    def of_keys(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(8)) % np.uint64(self.parts)).astype(np.int64)

    def of_grams(self, words: np.ndarray) -> np.ndarray:
        context = gram_keys(words[:-1])
        return self.of_keys(np.where(spread(words[:-1]), next_key(context, words[-1]), context))

    def write(self, name: str, keys: np.ndarray, counts: np.ndarray) -> None:
        """Writes a table; a repeated task puts an equal file in place."""
        store, folder = open_store(self.folder)
        own, arrays = f"{folder}/{uuid.uuid4().hex}", Table.arrays(keys, counts)
        with store.open_output_stream(own, compression=None) as out:
            out.write(np.array([len(a) for a in arrays], np.int64).tobytes())
            for values, kind in zip(arrays, Table.types(len(counts))):
                data = np.ascontiguousarray(values, kind).tobytes()
                out.write(data + bytes(-len(data) % 8))
        store.move(own, f"{folder}/{name}")

    def look_up(self, kind: str, keys: np.ndarray, parts: np.ndarray, counts: int = 1) -> np.ndarray:
        """The stored counts of the keys, zero for unknown ones, and in a last row their places in the files."""
        found = np.zeros((counts + 1, len(keys)), np.int64)
        for part, at in by_part(parts):
            if table := mapped(self.folder, f"{kind}-{part}", counts):
                places, known = table.find(keys[at])
                found[:, at[known]] = [*table.values(places[known]), places[known]]
        return found


def spread(context: np.ndarray) -> np.ndarray:
    """Whether all words of each context are frequent: their numbers are odd."""
    return (context & 1).all(axis=0)


class Vocabulary(dict):
    """A small id for each word met, the hash behind each id, and what the model knows of it."""

    def __init__(self):
        super().__init__()
        self.hashes = [START, END]
        self.known = np.zeros((2, 0), np.int64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.hashes)
        self.hashes.append(xxhash.xxh64_intdigest(word) | 2)  # never START or END
        return number


def word_ids(texts: list[str | None], words: Vocabulary, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one row of ids, and where each begins: one place less than ``order`` before its words, an end after them.

    Letters A-Z count as lower case; words end at ASCII white space.
    """
    before = [0] * (order - 1)
    rows = [[*before, *map(words.__getitem__, (t or "").encode("utf-8", "surrogatepass").lower().split()), 1] for t in texts]
    begins = np.cumsum([0, *map(len, rows)])
    return np.fromiter((i for row in rows for i in row), np.int64, begins[-1]), begins[:-1]


@dataclass(frozen=True)
class Numbering:
    """Numbers for the words of ``layout``, in the order of the files; odd ones for words with over ``many`` occurrences."""

    layout: Layout
    begins: np.ndarray
    many: int

    def look_up(self, words: Vocabulary) -> np.ndarray:
        """Number and occurrences of each word of the vocabulary; unknown ones share a number."""
        new = np.array(words.hashes[words.known.shape[1]:], np.uint64)
        parts = self.layout.of_keys(new)
        n, places = self.layout.look_up("words", new, parts)
        numbers = np.where(n > 0, self.begins[parts] + places, self.begins[-1]) * 2 + (n > self.many)
        words.known = np.concatenate([words.known, [numbers, n]], axis=1)
        return words.known


def windows(row: np.ndarray, size: int) -> np.ndarray:
    """For each place of the row, the ``size`` numbers that end there; the first one stands for those before it."""
    padded = np.concatenate([np.repeat(row[:1], size - 1), row])
    return np.stack([padded[i:i + len(row)] for i in range(size)])


def text_slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Vocabulary]]:
    """Rows whose texts are worked on at once, and the words met so far."""
    words = Vocabulary()
    for frame in batches:
        at = 0
        for texts in slices(frame["text"].tolist(), SLICE_CHARS):
            if len(words) > KEPT_WORDS:
                words = Vocabulary()
            yield frame.iloc[at:at + len(texts)], words
            at += len(texts)


def count_words(layout: Layout, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of words per slice of texts; the place before a text counts as one."""
    for frame, words in text_slices(batches):
        ids, _ = word_ids(frame["text"].tolist(), words, 2)
        n = np.bincount(ids)
        used = np.flatnonzero(n)
        hashes = np.array(words.hashes, np.uint64)[used]
        yield packed_rows("words", 0, np.stack([hashes.view(np.int64), n[used]]), layout.of_keys(hashes))


def packed_rows(kind: str, level: int, numbers: np.ndarray, parts: np.ndarray) -> pd.DataFrame:
    rows = [(part, kind, level, len(at), pack(numbers[:, at])) for part, at in by_part(parts)]
    return pd.DataFrame(rows, columns=["part", "kind", "level", "n", "data"])


def merge_words(layout: Layout, frame: pd.DataFrame) -> pd.DataFrame:
    """Writes one part of the words; returns how many there are, their occurrences, and the number of texts."""
    hashes, n = unpack_all(frame, "words", 2)
    keys, _, n = merged(hashes.view(np.uint64), n[None])
    part = int(frame["part"].iloc[0])
    layout.write(f"words-{part}", keys, n)
    return pd.DataFrame([{"part": part, "words": len(keys), "n": int(n.sum()), "texts": int(n[0][keys == START].sum())}])


def count_grams(numbering: Numbering, order: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of sequences of ``order`` words per slice of texts."""
    for frame, words in text_slices(batches):
        ids, _ = word_ids(frame["text"].tolist(), words, order)
        grams = windows(numbering.look_up(words)[0][ids], order)[:, ids != 0]
        yield packed_grams(numbering.layout, order, grams, np.ones(grams.shape[1]))


def packed_grams(layout: Layout, level: int, grams: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    """Equal sequences merged, in the order of their first words, which compresses well."""
    _, first, n = merged(gram_keys(grams), n[None])
    order = np.argsort(grams[0, first])
    grams = grams[:, first[order]]
    return packed_rows("grams", level, np.concatenate([grams, n[:, order]]), layout.of_grams(grams))


def merge_grams(layout: Layout, level: int, frame: pd.DataFrame) -> pd.DataFrame:
    """Writes one part of the sequences of ``level`` words and of what follows their contexts.

    Passes on their endings with the number of different words before each. An
    ending at the start of a text has nothing before it and keeps its count.
    """
    part = int(frame["part"].iloc[0])
    numbers = unpack_all(frame, "grams", level + 1)
    keys, first, n = merged(gram_keys(numbers[:-1]), numbers[-1:])
    grams = numbers[:-1, first]
    layout.write(f"grams{level}-{part}", keys, n)
    frequent = unpack_all(frame, "contexts", 1 + FOLLOWERS)
    if frequent.shape[1]:
        found, _, followers = merged(frequent[0].view(np.uint64), frequent[1:])
        layout.write(f"frequent{level}-{part}", found, followers)
    n = n[0]
    sums = np.array([[*((n == k).sum() for k in range(1, 5)), (n > 2).sum(), n.sum()]]).T
    passed = [frame[frame["kind"] == "types"].assign(part=0), packed_rows("types", level, sums, np.zeros(1, np.int64))]
    if level > 1:
        contexts, first, followers = merged(gram_keys(grams[:-1]), np.stack([n, n == 1, n == 2, n > 2]))
        apart = spread(grams[:-1, first])
        # A context followed once is left out: that it is known as a shorter sequence tells as much.
        kept = ~apart & ((followers[0] > 1) | (grams[-2, first] >> 1 == START))
        layout.write(f"contexts{level - 1}-{part}", contexts[kept], followers[:, kept])
        passed.append(packed_rows("contexts", level - 1, np.concatenate([contexts[None].view(np.int64), followers])[:, apart],
                                  layout.of_keys(contexts[apart])))
        passed.append(packed_grams(layout, level - 1, grams[1:], np.where(grams[1] >> 1 == START, n, 1)))
    return pd.concat(passed)


def merged_by_part(grams: DataFrame, layout: Layout, level: int) -> DataFrame:
    return grams.groupBy("part").applyInPandas(lambda frame: merge_grams(layout, level, frame), PACKED)


def discounts(types: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more, by how many types have counts 1 to 4."""
    if not all(types):
        return np.array([0, 0.5, 0.75, 0.9])
    share = types[0] / (types[0] + 2 * types[1])
    return np.array([0, *(np.clip(k - (k + 1) * share * types[k] / types[k - 1], 0.05, k) for k in (1, 2, 3))])


@dataclass(frozen=True)
class Model:
    """Probability of a word after the ``order - 1`` before it, from stored counts and ``sums`` per length of sequences."""

    numbering: Numbering
    order: int
    sums: np.ndarray
    distinct: int
    tokens: int

    def score(self, texts: list[str | None], words: Vocabulary) -> pd.DataFrame:
        """Per text: tokens, known tokens, and its log10 probability by word counts alone and by the model."""
        ids, begins = word_ids(texts, words, self.order)
        numbers, n = self.numbering.look_up(words)[:, ids]
        tokens = ids != 0
        base = np.log10((n + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))
        return pd.DataFrame({
            "n_tokens": np.add.reduceat(tokens, begins, dtype=np.int64),
            "n_known": np.add.reduceat(tokens & (n > 0), begins, dtype=np.int64),
            "base_score": np.add.reduceat(np.where(tokens, base, 0), begins),
            "score": np.add.reduceat(np.where(tokens, np.log10(self.after(numbers)), 0), begins)})

    def after(self, numbers: np.ndarray) -> np.ndarray:
        """Each word's probability after those before it: longer sequences correct what shorter ones say."""
        layout = self.numbering.layout
        chance = np.full(len(numbers), 1 / (self.distinct + 1))  # all words and one unknown
        one, two, _, _, often, total = self.sums[0]
        followers = np.array([total, one, two, often])[:, None]
        for level, sums in enumerate(self.sums, 1):
            taken = discounts(sums[:4].tolist())
            grams = windows(numbers, level)
            keys = gram_keys(grams)
            order, begins = sort_keys(keys)
            same = np.empty_like(order)
            same[order] = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(order)))
            grams, keys = grams[:, order[begins]], keys[order[begins]]
            n, _ = layout.look_up(f"grams{level}", keys, layout.of_grams(grams))
            total, spared = np.maximum(followers[0], 1), taken[1:] @ followers[1:]
            corrected = ((n - taken[np.minimum(n, 3)])[same] + spared * chance) / total
            chance = np.where(followers[0] > 0, corrected, chance)
            if level < self.order:
                followers = self.followers(level, grams, keys, n)[:, np.concatenate([same[:1], same[:-1]])]
        return chance

    def followers(self, level: int, contexts: np.ndarray, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        found = np.zeros((FOLLOWERS, len(keys)), np.int64)
        apart, parts = spread(contexts), self.numbering.layout.of_keys(keys)
        for kind, which in (("frequent", apart), ("contexts", ~apart)):
            found[:, which] = self.numbering.layout.look_up(f"{kind}{level}", keys[which], parts[which], FOLLOWERS)[:-1]
        found[:2, (found[0] == 0) & (n > 0)] = 1
        return found


def train_model(docs: DataFrame, order: int = 3) -> Model:
    """Counts all whole texts of ``docs`` into a new folder of shared storage: sequences of up to ``order`` words.

    Null texts count as empty: one end after the start.
    """
    spark = ready(docs)
    folder = work_dir(spark, "language-models", uuid.uuid4().hex)
    store, path = open_store(folder)
    store.create_dir(path)
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    layout = Layout(folder, 1 + size // PART_BYTES)
    texts = docs.select("text")
    counted = texts.mapInPandas(lambda batches: count_words(layout, batches), PACKED).groupBy("part").applyInPandas(
        lambda frame: merge_words(layout, frame), "part int, words long, n long, texts long").toPandas()
    sizes = np.zeros(layout.parts, np.int64)
    sizes[counted["part"]] = counted["words"]
    n_texts = int(counted["texts"].sum())
    tokens = int(counted["n"].sum()) - n_texts
    numbering = Numbering(layout, np.cumsum([0, *sizes]), tokens // layout.parts)
    grams = texts.mapInPandas(lambda batches: count_grams(numbering, order, batches), PACKED)
    for level in range(order, 0, -1):
        grams = merged_by_part(grams, layout, level)
    sums = np.zeros((order, SUMS), np.int64)
    for row in grams.collect():  # a few numbers per part and length
        sums[row.level - 1] += unpack(row.data, SUMS, row.n)[:, 0]
    return Model(numbering, order, sums, int(sizes.sum()) - (n_texts > 0), tokens)


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` with tokens, known tokens and log10 probabilities of each whole text; perplexity is
    ``10 ** (-score / n_tokens)``."""
    known = ready(docs).sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, words in text_slices(batches):
            scores = known.value.score(frame["text"].tolist(), words)
            scores.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield scores

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents`` by a model of those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train_model(docs.where(~held_out()))
    return with_scores(docs, model).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
