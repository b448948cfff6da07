import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.llm.repeats import CommonExtensions, find_runs, run_report, with_runs


def plain_runs(words):
    """Runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(end - period + 1, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def test_extensions_equal_a_word_by_word_comparison():
    rng = random.Random(1)
    for n in [1, 2, 30, 31, 32, 500, 3000]:
        for letters in (1, 2, 40):
            words = np.array([rng.randrange(letters) for _ in range(n)])
            words[n // 2:] = words[:n - n // 2]
            pairs = np.array([rng.sample(range(n + 1), 2) for _ in range(60)])
            want = []
            for a, b in pairs:
                end = next((i for i in range(n - max(a, b)) if words[a + i] != words[b + i]), n - max(a, b))
                want.append(end)
            assert CommonExtensions(words)(pairs[:, 0], pairs[:, 1]).tolist() == want


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 12)), max_size=6))
def test_runs_equal_a_plain_search(parts):
    words = [w for part, times in parts for w in part * times]
    assert [tuple(r) for r in find_runs(np.array(words, np.int64), len(words)).tolist()] == plain_runs(words)


def test_odd_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "x y x y " * 4, "é\tb\x0bé b é b é b c"]
    texts += ["stop " * 50_000, "a b " * 10_000 + "c " * 9] + ["go on " * 5] * 3
    texts += [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, repeats int")
    got = {r.doc_id: r for r in with_runs(docs).collect()}
    assert len(got) == len(texts) and got[0].repeats == 1
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        if len(words) < 1000:
            assert [tuple(r) for r in got[i].runs] == plain_runs(words), text
            assert got[i].collapsed == plain_collapse(words, plain_runs(words))
    assert [tuple(r) for r in got[9].runs] == [(0, 50_000, 1)] and got[9].collapsed == "stop"
    assert [tuple(r) for r in got[10].runs] == [(0, 20_000, 2), (20_000, 9, 1)] and got[10].collapsed == "a b c"


def test_report_names_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b a " + "c " * 6 + "d e f " * 6), (2, "no run")], "doc_id long, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert first[1:6] == (3, 9, 6, 1, 6000) and second[1:6] == (0, None, None, None, None)
    assert run_report(docs.limit(0)).count() == 0
