import random
import zlib
from itertools import combinations

import numpy as np

from shopflow.llm.sharding import minimax_cuts, shard_by_bytes


def test_cuts_have_the_smallest_possible_largest_shard():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.choice([0, 1, 2, 5, 9, 40]) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        cuts = minimax_cuts(np.array(sizes), shards)
        assert len(cuts) == shards and cuts[0] == 0 and cuts == sorted(cuts)

        def largest(cuts):
            return max(sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)]))

        places = sorted([*range(len(sizes) + 1)] * (shards - 1))
        assert largest(cuts) == min(largest([0, *c]) for c in combinations(places, shards - 1))


def test_huge_group_leaves_no_shard_empty():
    sizes = np.array([10] * 50 + [500] + [10] * 50)
    cuts = minimax_cuts(sizes, 8)
    assert min(sizes[a:b].sum() for a, b in zip(cuts, [*cuts[1:], len(sizes)])) > 0


def test_rows_keep_their_groups_and_number_each_shard(spark):
    rng = random.Random(2)
    texts = ["copy " * 9] * 300 + [None, "", "é"] + ["x" * rng.randrange(400) + str(i) for i in range(900)]
    rows = [(i if i % 50 else None, t, "a", 5) for i, t in enumerate(texts)] + [(1, texts[1], "a", 5)] * 3
    rng.shuffle(rows)
    got = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, place string, size int")).collect()
    want = sorted((repr(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((repr(r.doc_id), r.size, r.text_crc32) for r in got) == want
    assert len({(r.text_crc32, r.shard) for r in got}) == len({r.text_crc32 for r in got})
    total, largest = sum(r.size for r in got), 303 * 46
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
        assert sum(r.size for r in got if r.shard == shard) < total / 8 + largest


def test_empty_table(spark):
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
