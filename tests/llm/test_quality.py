import random

import numpy as np

from shopflow.llm.quality import BLOCK, ByteNetwork, held_out, keep_good, fit_quality, train, with_quality

WORDS = ["the", "house", "and", "river", "was", "green", "under", "many", "stones", "of", "light"]


def text(rng, good, n=60):
    """Made-up prose, or made-up junk of shouted words."""
    words = rng.choices(WORDS, k=rng.randrange(5, n))
    return " ".join(words if good else [w.upper() + "!!" for w in words])


def test_gradients_match_differences():
    rng = random.Random(1)
    data = (text(rng, True, 200) * 3).encode()
    network = ByteNetwork.fresh(3)

    def loss():
        return -np.log(1 - network.score(data))

    found = network.gradients(data, 0)
    parts = [network.filters, network.bias, network.hidden, network.out]
    for weights, gradient in zip(parts, found):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = weights[at]
        weights[at] = kept + 1e-2
        high = loss()
        weights[at] = kept - 1e-2
        low = loss()
        weights[at] = kept
        assert abs((high - low) / 2e-2 - gradient[at]) < 0.1 * abs(gradient[at]) + 1e-3


def test_score_reads_the_end_of_long_texts():
    rng = random.Random(2)
    rows = [(text(rng, i % 2), i % 2) for i in range(200)]
    network = train([t.encode() for t, _ in rows], [y for _, y in rows], steps=200)
    good = " ".join(rng.choices(WORDS, k=40 * BLOCK)).encode()
    junk = good[:len(good) // 4] + b" WAS!! THE!! RIVER!!" * (len(good) // 20)
    assert network.score(good) > 0.9 and network.score(junk) < 0.5
    assert 0 <= network.score(b"") <= 1


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, i % 3 > 0), 9, "x") for i in range(600)]
    labels = [(i, int(i % 3 > 0)) for i in range(600)] + [(5, None), (None, 1), (7, 1), (10_000, 0)]
    rows += [(601, None, 9, "x"), (602, "", 9, "x"), (None, text(rng, True), 9, "x"), (3, rows[3][1], 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, quality string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    network = fit_quality(docs, marks)
    scored = with_quality(docs.where(held_out()), network).collect()
    assert len(scored) > 80 and sum((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in scored if r.doc_id < 600) > 0.97 * len(scored) - 2
    kept = keep_good(docs, marks)
    assert kept.columns == docs.columns
    assert abs(kept.count() - 402) < 8


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_quality(docs, marks) is None
    assert with_quality(docs, None).first().score == 0.5
    assert keep_good(docs.limit(0), marks).count() == 0
