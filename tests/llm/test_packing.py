import os
import random

import numpy as np
from tokenizers import Tokenizer

from shopflow.llm.packing import fill_up, first_fit_decreasing, pack_documents, pack_group
from shopflow.llm.token_ids import ByteTokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_go_into_the_first_bin_with_room():
    rng = random.Random(1)
    for n in [0, 1, 2, 3, 17, 200]:
        sizes = [rng.randrange(1, 101) for _ in range(n)]
        room, want = [], {}
        for piece in sorted(range(n), key=lambda i: -sizes[i]):
            at = next((b for b, left in enumerate(room) if left >= sizes[piece]), len(room))
            room += [100] * (at == len(room))
            room[at] -= sizes[piece]
            want[piece] = at
        assert first_fit_decreasing(sizes, 100) == [want[i] for i in range(n)]


def test_sequences_hold_each_token_once_and_fill_up():
    rng = random.Random(2)
    for lengths in [[1], [2048], [2049], [1500] * 40, [5] * 3, [rng.randrange(1, 9000) for _ in range(300)]]:
        packed = pack_group(lengths, 2048)
        held = sorted(piece for pieces in packed for piece in pieces)
        for doc, n in enumerate(lengths):
            own = [(start, end) for d, start, end in held if d == doc]
            assert [a for a, _ in own] == [0, *(b for _, b in own[:-1])] and own[-1][1] == n
        room = sorted(2048 - sum(end - start for _, start, end in pieces) for pieces in packed)
        assert room[0] >= 0 and all(left < 64 for left in room[:-1])


def test_a_piece_is_cut_only_for_enough_room():
    assert fill_up([[(0, 0, 90)], [(1, 0, 50)]], 100, 20) == [[(1, 0, 50)], [(0, 0, 90)]]
    assert fill_up([[(0, 0, 70)], [(1, 0, 50)]], 100, 20) == [[(1, 30, 50)], [(0, 0, 70), (1, 0, 30)]]


def test_ids_are_those_of_the_library():
    rng = random.Random(3)
    texts = ["", " ", "a  b \n\n c\t\t d<|endoftext|> e  ", "a\x1cb \x1d c", "don't  'll we'll", " " * 9000 + "x", "a" * 9000,
             "ſs ʼ ’ll ꙮ ⁷ ٣ ᏼ", "東京 タワー가나", "é́‍👩‍🚀 　 x"]
    texts += ["".join(rng.choices("ab ,'\n\té9中̀\x85", k=60)) for _ in range(200)]
    own, library = ByteTokenizer(open(VOCABULARY, encoding="utf-8").read()), Tokenizer.from_file(VOCABULARY)
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_documents_come_back_whole(spark):
    rng = random.Random(4)
    texts = [None, "", "word " * 9000, "one", "one"] + [f"text {i} " * rng.randrange(900) for i in range(200)]
    rows = [(i if i % 50 else None, t, "x", 1) for i, t in enumerate(texts)] + [(2**60 + 1, "large id", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, offset int")
    got = pack_documents(docs, VOCABULARY, end_id=1, length=512).collect()
    library = Tokenizer.from_file(VOCABULARY)
    want = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, *_ in rows]
    assert sum(len(r.ids) // 4 for r in got) == sum(len(ids) for _, ids in want)
    single = {i: ids for i, ids in want if i is not None and i < 2**60}
    for doc_id, ids in single.items():
        pieces = sorted((r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got if r.doc_id == doc_id)
        assert sum((p for _, p in pieces), []) == ids and pieces[0][0] == 0
    assert sorted(r.doc_tokens for r in got if r.start == 0) == sorted(len(ids) for _, ids in want)
    assert sum(r.doc_id == 2**60 + 1 for r in got) >= 2
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(sequences.values()) <= 512


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, end_id=1).count() == 0
