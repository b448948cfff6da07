import random

import xxhash
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.simhash import drop_near_duplicates, fingerprint, near_pairs, simhash_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(items, linked):
    """Smallest reachable item by repeated search."""
    label = {}
    for start in sorted(items):
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in label:
                label[x] = start
                todo += [y for y in items if linked(x, y)]
    return label


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprint_matches_plain_count():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "one TWO", "É é\x0bÀ b", "a b c " * 70_000]
    texts += [" ".join(rng.choices("abcdefgh", k=n)) for n in (3, 4, 254, 255, 256, 257, 900)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_near_pairs_match_all_comparisons(spark):
    rng = random.Random(6)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (0, 1, 2, 3, 3, 4, 5)}
    got = near_pairs(spark.createDataFrame([(signed(v),) for v in values], "fp long"))
    want = {frozenset((signed(a), signed(b))) for a in values for b in values if 0 < (a ^ b).bit_count() <= 3}
    rows = [frozenset(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_fingerprints_are_never_broadcast(spark):
    values = spark.range(200).select(F.xxhash64("id").alias("fp"))
    assert "Broadcast" not in near_pairs(values)._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_hubs_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(5, 5), (None, 3), (200, 201)]
    links += [(201, 200), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 50)}, 201: 200}


def test_groups_and_kept_rows(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for start in range(0, 60, 6):
        base = rng.choices(words, k=600)
        for k in range(6):
            text = base[:]
            text[rng.randrange(600)] = "changed"
            rows.append((start + k, " ".join(text)))
    rows += [(3, rows[3][1]), (90, None), (91, ""), (None, "  "), (None, "only without id"), (None, "only without id")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fp string, text_key int")
    prints = {fingerprint(t) for _, t in rows}
    label = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    ids = {p: [d for d, t in rows if label[fingerprint(t)] == label[p] and d is not None] for p in prints}
    want = sorted((repr(d), f"{fingerprint(t):016x}", repr(min(ids[fingerprint(t)], default=None))) for d, t in rows)
    got = simhash_components(docs).collect()
    assert sorted((repr(r.doc_id), r.fingerprint, repr(r.component_id)) for r in got) == want

    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(repr(r.doc_id) for r in kept.collect()) == sorted(
        repr(min((d for d, t in rows if label[fingerprint(t)] == group and d is not None), default=None))
        for group in set(label.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_components(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0
