import hashlib
import random

from shopflow.llm.chunk_prints import GEAR, MOST, chunk_fingerprint, compare_with_next, contained, cuts, gear_hashes


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))


def test_gear_hashes_match_the_rolling_sum():
    text = random.Random(1).randbytes(500)
    rolling, want = 0, []
    for b in text:
        rolling = (rolling * 2 + int(GEAR[b])) % 2**32
        want.append(rolling)
    assert gear_hashes(text).tolist() == want
    assert gear_hashes(b"").tolist() == []


def test_chunks_cover_the_text():
    rng = random.Random(2)
    for text in [b"", b"a", b"x" * 5000, *(rng.randbytes(n) for n in (7, 8, 9, 100, 3000))]:
        ends = cuts(text)
        assert ends == sorted(set(ends)) and (ends[-1:] or [0]) == [len(text)]
        assert all(b - a <= MOST for a, b in zip([0, *ends], ends))


def test_shifted_and_mixed_texts():
    rng = random.Random(3)
    a, b = words(rng, 2000), words(rng, 2000)
    print_a = chunk_fingerprint(a)
    assert contained(print_a, chunk_fingerprint(b[:777] + a)) > 0.98
    assert contained(print_a, chunk_fingerprint(a[len(a) // 2:] + a[:len(a) // 2])) > 0.98
    assert abs(contained(print_a, chunk_fingerprint(a[:len(a) // 4] + b)) - 0.25) < 0.05
    assert contained(print_a, chunk_fingerprint(b)) < 0.01
    assert contained("", "") == contained(print_a, print_a) == 1 and contained("", print_a) == contained(print_a, "") == 0


def test_edits_take_the_next_text(spark):
    rng = random.Random(4)
    texts = {i * 7 - 30: words(rng, rng.randrange(1, 120)) for i in range(60)} | {5: None, 6: "", 2**62: "é" * 9, 2**62 + 1: "b"}
    rows = [(i, t, 1.0, "x") for i, t in texts.items()]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in compare_with_next(
        spark.createDataFrame(rows, "doc_id long, text string, id double, range string")).collect()}
    ids = sorted(texts)
    for at, doc_id in enumerate(ids):
        text, after = texts[doc_id] or "", texts[ids[(at + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got.pop(doc_id)
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (chunk_fingerprint(text), chunk_fingerprint(edited))
        assert row.near_edited == contained(chunk_fingerprint(text), chunk_fingerprint(edited))
        assert row.near_next == contained(chunk_fingerprint(text), chunk_fingerprint(after))
    assert not got


def test_repeated_missing_and_no_ids(spark):
    schema = "doc_id long, text string"
    rows = [(1, "same"), (1, "same"), (1, "other"), (None, "no id"), (None, None), (2, "last one")]
    assert sorted(repr(r.doc_id) for r in compare_with_next(spark.createDataFrame(rows, schema)).collect()) == sorted(
        repr(i) for i, _ in rows)
    assert compare_with_next(spark.createDataFrame([], schema)).count() == 0
    assert compare_with_next(spark.createDataFrame([(3, "alone here")], schema)).first().near_next == 1
