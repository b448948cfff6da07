import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopflow.llm.manifest import dataset_manifest, folded_root, proof_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes, proofs):
    """The top of a list of (digest, rows below), noting the neighbours that each row passes."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for row in below:
                    proofs[row] += [d for j, (d, _) in enumerate(run) if j != i]
        nodes = [(digest(*(d for d, _ in run)), [row for _, below in run for row in below]) for run in runs]
    return nodes[0]


def plain(rows):
    """Leaf, subroot, root and siblings of each (doc_id, source, text), by lists."""
    proofs, groups = defaultdict(list), defaultdict(list)
    for i, row in enumerate(rows):
        groups[row[1]].append((row[0] is not None, row[0], leaf(row), i))
    tops = [grow([(d, [i]) for *_, d, i in sorted(groups[g], key=lambda x: (x[0], x[1] or 0, x[2]))], proofs)
            for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    subroots = {i: d for d, below in tops for i in below}
    root, _ = grow(tops, proofs)
    return sorted((repr(r[0]), leaf(r), subroots[i], root, digest(*proofs[i]), root) for i, r in enumerate(rows))


def manifest(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, text string, tree int, leaf string")
    return dataset_manifest(docs, ["doc_id", "source", "text"], "doc_id", "source")


@pytest.mark.parametrize("hot", [1, 16, 17, 256, 700])
def test_equals_a_plain_tree(spark, hot):
    rng = random.Random(hot)
    rows = [(i, "hot", f"Text {i} é") for i in range(hot)]
    rows += [(1000 + i, rng.choice([None, "", "é", "z", "a", "中"]), rng.choice([None, "", "same"])) for i in range(60)]
    rows += [(None, "a", "no id"), (None, "a", "other"), rows[-1], rows[-1]]
    rows += [(2000 + i, f"source {i}", "alone") for i in range(20)] * (hot > 20)
    rng.shuffle(rows)
    got = manifest(spark, rows).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")),
                                       folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((repr(r[0]), *r[1:]) for r in got) == plain(rows)


def test_another_row_gives_another_root(spark):
    rows = [(i, "a", f"Text {i}") for i in range(40)]
    got = manifest(spark, rows).select("root", folded_root(F.sha2(F.lit("changed"), 256), F.col("proof")).alias("folded"))
    assert got.where("root = folded").count() == 0


def test_one_row_and_empty_table(spark):
    (row,) = manifest(spark, [(1, None, None)]).collect()
    assert row.leaf == row.subroot == row.root == leaf((1, None, None)) and row.proof == []
    assert manifest(spark, []).count() == 0
