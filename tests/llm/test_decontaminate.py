import random

from shopflow.llm import decontaminate
from shopflow.llm.decontaminate import (PassageIndex, drop_contaminated, fewest_edits, split_words,
                                        with_benchmark_items)


def plain_edits(item, words):
    """Fewest edits between the item and any stretch of the words, by the usual table."""
    row = [0] * (len(words) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def made_up(rng, n, vocabulary):
    return rng.choices(vocabulary, k=n)


def edited(rng, words, edits):
    words = words[:]
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = rng.choice([["changed"], []]) or ([] if rng.random() < 0.5 else ["new", ])
    return words


def test_edits_match_the_table():
    rng = random.Random(1)
    for _ in range(400):
        item, words = made_up(rng, rng.randrange(1, 80), range(5)), made_up(rng, rng.randrange(0, 90), range(6))
        assert fewest_edits(item, words) == plain_edits(item, words)


def test_finds_edited_copies_and_nothing_else():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["the"] * 100
    items = [(i, " ".join(made_up(rng, rng.randrange(8, 70), vocabulary))) for i in range(80)]
    index = PassageIndex(items, 0.2, 5)
    texts, planted = [], []
    for k in range(600):
        item_id, item = rng.choice(items)
        words = item.split()
        copy = edited(rng, words, rng.randrange(len(words) // 5 + 1)) if k % 3 else made_up(rng, len(words), vocabulary)
        before, after = (made_up(rng, rng.randrange(60), vocabulary) for _ in range(2))
        texts.append(" ".join(before + copy + after).title().replace(" ", rng.choice([" ", ", ", "\n"])))
        planted.append(item_id if k % 3 else None)
    found = index.find(texts)
    hits = [want in dict(got) for want, got in zip(planted, found) if want is not None]
    assert all(hits)
    by_id = dict(items)
    for text, got in zip(texts, found):
        for item_id, edits in got:
            item = split_words(by_id[item_id])
            assert plain_edits(item, split_words(text)) == edits <= len(item) // 5


def test_finds_every_edited_copy_of_long_items():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(n, " ".join(made_up(rng, n, vocabulary))) for n in (20, 59, 120, 200, 400)]
    index = PassageIndex(items, 0.2, 5)
    for item_id, item in items:
        copies = [" ".join(edited(rng, item.split(), item_id // 5)) for _ in range(40)]
        assert all(item_id in dict(got) for got in index.find(copies)), item_id


def test_finds_shortened_copy_at_the_end_of_the_last_text():
    item = [f"w{i}" for i in range(19)]
    index = PassageIndex([(1, " ".join(item))], 0.2, 5)
    copy = " ".join(["before", *item[:4], *item[5:9], *item[10:14], *item[15:]])
    assert index.find([copy, copy]) == [[(1, 3)]] * 2


def test_finds_items_of_one_repeated_word():
    index = PassageIndex([(1, "0 0 0 0 0 0"), (2, "a a a a a b")], 0.2, 5)
    assert index.find(["x 0 0 0 0 0 0 y", "0 0 0 0", "0 0 0 1 0 0", "a a a a a b"]) == [[(1, 0)], [], [(1, 1)], [(2, 0)]]


def test_finds_text_without_spaces_and_short_items():
    items = [(1, "今日は天気がいいから散歩しましょう"), (2, "ประเทศไทยรวมเลือดเนื้อ"), (3, "too few words"), (4, "„Guten Morgen“, sagte er – und ging")]
    index = PassageIndex(items, 0.2, 5)
    texts = ["彼は「今日は天気がいいので散歩しましょう」と言った。", "xประเทศไทยรวมเลือดเนื้อx", "Far too few words.", "too many words",
             "«Guten Morgen» sagte er und ging"]
    assert index.find(texts) == [[(1, 2)], [(2, 0)], [(3, 0)], [], [(4, 0)]]


def test_exact_copies_are_always_found_in_odd_rows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(200)]
    items = [(i, " ".join(made_up(rng, n, vocabulary))) for i, n in enumerate([5, 6, 7, 13, 40, 300])]
    items += [(6, None), (7, ""), (8, "too few words"), (None, "no id but these words too"), (2, items[2][1])]
    long = " ".join(made_up(rng, 20_000, vocabulary))
    rows = [(i, long[:5000 * i] + " " + items[i][1] + " " + long) for i in range(6)]
    rows += [(6, None), (7, ""), (8, "too few words"), (9, long), (None, items[0][1]), (1, rows[1][1])]
    docs = spark.createDataFrame([(*r, "x", 2) for r in rows], "doc_id long, text string, items string, edits int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = with_benchmark_items(docs, benchmark)
    assert got.columns == docs.columns
    assert [[(x.item_id, x.edits) for x in r["items"]] for r in got.collect()] == [
        [(i, 0)] for i in range(6)] + [[], [], [(8, 0)], [], [(0, 0)], [(1, 0)]]
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [6, 7, 9]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_blocks_of_items_are_searched_one_after_the_other(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(200)]
    items = [(i, " ".join(made_up(rng, 12, vocabulary))) for i in range(20)]
    rows = [(i, f"{items[i][1]} and {items[(i * 7 + 1) % 20][1]}") for i in range(20)] + [(20, None), (21, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 6)
    found = with_benchmark_items(docs, benchmark)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: {x.item_id for x in r["items"]} for r in found.collect()} == {
        **{i: {i, (i * 7 + 1) % 20} for i in range(20)}, 20: set(), 21: set()}
