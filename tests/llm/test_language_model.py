import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopflow.llm import language_model
from shopflow.llm.language_model import Table, discounts, pack, train_model, unpack, with_scores


def split(text, order):
    return ["<"] * (order - 1) + [*(text or "").encode().lower().split(), ">"]


class PlainModel:
    """The same model by dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.n = Counter(w for t in texts for w in split(t, 1))
        grams = Counter()
        for words in (split(t, order) for t in texts):
            grams.update(tuple(words[i:i + order]) for i in range(len(words) - order + 1))
        self.levels = {}
        for level in range(order, 0, -1):
            followers = defaultdict(list)
            for gram, n in grams.items():
                followers[gram[:-1]].append(n)
            self.levels[level] = grams, followers, discounts([sum(n == k for n in grams.values()) for k in range(1, 5)])
            endings = Counter()
            for gram, n in grams.items():
                endings[gram[1:]] += n if gram[1:2] == ("<",) else 1
            grams = endings

    def after(self, context, word):
        chance = 1 / (len(self.n) + 1)
        for level in range(1, self.order + 1):
            grams, followers, taken = self.levels[level]
            before = tuple(context[len(context) - level + 1:])
            if counts := followers.get(before):
                n = grams[*before, word]
                chance = (n - taken[min(n, 3)] + sum(taken[min(c, 3)] for c in counts) * chance) / sum(counts)
        return chance

    def row(self, text):
        words, known = split(text, self.order), split(text, 1)
        base = sum(math.log10((self.n[w] + 0.5) / (self.n.total() + 0.5 * (len(self.n) + 1))) for w in known)
        places = range(self.order - 1, len(words))
        return (len(known), sum(self.n[w] > 0 for w in known), base,
                sum(math.log10(self.after(words[i - self.order + 1:i], words[i])) for i in places))


@pytest.mark.parametrize("order, training", [(3, 300), (3, 1), (3, 0), (2, 300), (1, 300), (4, 300)])
def test_matches_plain_model(spark, monkeypatch, order, training):
    monkeypatch.setattr(language_model, "PART_BYTES", 4000)  # several files
    rng = random.Random(1)
    vocabulary = ["the", "The", "é", "É", "of"] * 8 + [f"w{i}" for i in range(60)]
    texts = [None, "", " \t\n", "one", "< > \x00"] + [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 40))) for _ in range(400)]
    texts[200] = "the " * 3_000 + "w1 w2"
    texts.append("the " * 3_000 + "w1 unseen w2")
    rows = [(i if i % 90 else None, t, 3.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    model = train_model(docs.where(f"coalesce(doc_id, 0) < {training}"), order)
    plain = PlainModel([t for i, t, _ in rows if (i or 0) < training], order)
    assert (model.tokens, model.distinct) == (plain.n.total(), len(plain.n))
    got = with_scores(docs, model).collect()
    assert [r.doc_id for r in got] == [i for i, *_ in rows]
    want = [plain.row(t) for _, t, _ in rows]
    assert [(r.n_tokens, r.n_known) for r in got] == [w[:2] for w in want]
    np.testing.assert_allclose([(r.base_score, r.score) for r in got], [w[2:] for w in want], rtol=1e-9, atol=1e-9)
    if training:
        known = [*plain.n, "never seen"]
        for context in [["<"] * 3, ["<", "<", b"the"], [b"w5", b"the", b"of"], [b"the"] * 3, [b"never", b"w1", b"never"]]:
            assert abs(sum(plain.after(context, w) for w in known) - 1) < 1e-9


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_scores(docs, train_model(docs)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 7, 5000])
def test_table_finds_its_keys_only(size):
    rng = np.random.default_rng(size)
    keys = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
    counts = rng.choice([1, 2, 254, 255, 256, 1 << 40], (2, size))
    table = Table(Table.arrays(keys, counts))
    places, known = table.find(keys)
    assert known.all() and places.tolist() == list(range(size))
    assert np.array_equal(np.array(list(table.values(places))), counts)
    assert not table.find(rng.integers(0, 1 << 64, 1000, np.uint64))[1].any()


def test_packed_numbers_come_back():
    numbers = np.array([[0, -1, 1 << 40], [5, 6, 7]])
    assert np.array_equal(unpack(pack(numbers), 2, 3), numbers)
    assert unpack(pack(numbers[:, :0]), 2, 0).shape == (2, 0)
