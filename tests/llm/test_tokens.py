import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from shopflow.llm.bpe import Decoder, Transducer, WordTokenizer, sufficient_lookahead, token_digests, with_tokens
from shopflow.llm.token_count import TokenCounter, whole_tokens, with_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, WORD_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")
FRAGMENTS = ["a", "b", "  ", "\n", "\t", "É", "é", "'s", "'LL", "1", "²", "!", "<|endoftext|>", "<|endof", "न", "ि",
             "𠀀", "\x85", "\x1c", "😀", "中", " the", " and", "Σ", "İ", "_", "́"]
LONG = ["ab" * 4000, "!" * 5000, "word " * 3000, "é" * 3000]


def definition(path):
    with open(path, encoding="utf-8") as f:
        return f.read()


def odd_texts(n=3000):
    rng = random.Random(3)
    letters = ["".join(rng.choices("aehintrs", k=rng.randrange(100, 3000))) for _ in range(30)]
    return ["", *LONG, *letters, *("".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(n))]


def test_counts_equal_the_library():
    text = definition(BYTE_FILE)
    library, counter = Tokenizer.from_str(text), TokenCounter(text, whole_tokens(text))
    for t in odd_texts():
        assert counter.count(t) == len(library.encode(t, add_special_tokens=False).ids), t[:80]


def test_ids_and_decoded_text_equal_the_library():
    text = definition(WORD_FILE)
    library, own = Tokenizer.from_str(text), WordTokenizer(text)
    for t in odd_texts():
        ids = library.encode(t, add_special_tokens=False).ids
        packed = own.encode(t)
        assert list(memoryview(packed).cast("I")) == ids, t[:80]
        assert own.decode(packed, block=5) == library.decode(ids, skip_special_tokens=False)


def test_stream_equals_whole_merge_and_holds_few_symbols():
    merges = [("a", "b"), ("c", "ab"), ("b", "c"), ("ab", "ab"), ("a", "a"), ("aa", "aa"), ("aa", "b")]
    transducer = Transducer(merges)
    rng = random.Random(4)
    for _ in range(300):
        symbols = rng.choices("abc", k=rng.randrange(200))
        taken, ahead, out = 0, 0, []

        def feed():
            nonlocal taken
            for s in symbols:
                taken += 1
                yield s

        for token in transducer.stream(feed()):
            ahead = max(ahead, taken - sum(map(len, out)))
            out.append(token)
        assert out == transducer.merge(symbols[:])
        assert ahead <= transducer.window + 1


def test_merges_out_of_order_are_refused():
    with pytest.raises(ValueError):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_decoder_keeps_unfinished_characters():
    decoder = Decoder({i: bytes([b]) for i, b in enumerate("é中!".encode())} | {9: b"\xff"})
    assert [decoder.feed([i]) for i in range(6)] == ["", "é", "", "", "中", "!"]
    assert decoder.feed([9, 0], last=True) == "��"


def test_tables_with_odd_rows(spark):
    rows = [(1, None, 7, "x"), (1, "", 7, "x"), (None, "The and", 7, "x"), (2, LONG[0], 7, "x"), (2, LONG[0], 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string")
    library = Tokenizer.from_file(BYTE_FILE)
    got = with_token_counts(docs, BYTE_FILE)
    assert got.columns == docs.columns
    assert [r.n_tokens for r in got.collect()] == [len(library.encode(r[1] or "").ids) for r in rows]
    library = Tokenizer.from_file(WORD_FILE)
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                     hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert [tuple(r) for r in token_digests(docs, WORD_FILE).collect()] == want
    assert with_tokens(docs.limit(0), WORD_FILE).count() == 0
    assert with_token_counts(docs.limit(0), BYTE_FILE).count() == 0
