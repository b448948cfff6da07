"""Streaming BPE encoding and decoding with bounded lookahead.

Merges are applied in rank order, so what follows a position can change only a
bounded stretch of tokens before it. The merge list tells how long that stretch
is; tokens further back are final and can be emitted before the text ends.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.common import read_table, ready, slices, unused_name
from shopflow.llm.pretokens import SETTLED, Splitter, to_letters

NEVER = 1 << 60
#: Stands for the mark that ends a word, in one character that no word has.
END = "\n"
#: Words whose ids and text a worker keeps at most; beyond it, it starts anew.
KEPT_WORDS = 400_000
#: Characters of text whose ids and decoded text are handed back to Spark together.
SLICE_CHARS = 4 << 20


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols beyond which a following text can't change the tokens.

    Take two texts with a common beginning and the last boundary up to which
    their tokens agree. It moves back only when a merge joins the last agreed
    token ``left`` to the token after it, which from then on begins with
    ``left``. A later merge moves it back again only if its right part begins
    so. Chains of such merges, each of a later rank, bound the whole way.

    This needs every token to be made before it is merged on.
    """
    farthest: dict[str, int] = {}
    unmade = {left + right for left, right in merges}
    for left, right in merges:
        if left in unmade or right in unmade:
            raise ValueError(f"the merge of {left!r} and {right!r} comes before one of their own")
        unmade.discard(left + right)
        before = max((farthest.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        farthest[left] = max(farthest.get(left, 0), len(left) + before)
    return max(farthest.values(), default=0)


class Transducer:
    """Turns a stream of symbols into tokens, holding only as many symbols as the merges can still touch."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * (self.lookahead + max((len(a + b) for a, b in merges), default=1))

    def merge(self, tokens: list[str]) -> list[str]:
        """The tokens after all merges, each time the first pair of the lowest rank."""
        rank = self.rank.get
        ranks = [rank(pair, NEVER) for pair in zip(tokens, tokens[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            i = ranks.index(lowest)
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), NEVER)
        return tokens

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        symbols, held = iter(symbols), []
        while True:
            held += islice(symbols, self.window + 1 - len(held))
            if len(held) <= self.window:
                yield from self.merge(held)
                return
            final, at = len(held) - self.lookahead, 0
            for token in self.merge(held[:]):
                if at + len(token) > final:
                    break
                yield token
                at += len(token)
            del held[:at]


class Decoder:
    """Turns a stream of token ids into text, keeping the bytes of an unfinished character."""

    def __init__(self, pieces: dict[int, bytes], separator: bytes = b""):
        self.pieces, self.separator, self.started = pieces, separator, False
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        joined = self.separator.join(map(self.pieces.__getitem__, ids))
        if joined and self.started:
            joined = self.separator + joined
        self.started |= bool(joined)
        return self.characters.decode(joined, last)


class WordTokenizer:
    """Encodes with a lower-casing BPE vocabulary whose words end in a mark, and decodes.

    Ids are unsigned 32-bit little-endian numbers, one after the other. The
    vocabulary names no way to rebuild texts, so decoding gives its tokens as they
    are written there, with a space between.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        suffix = model["end_of_word_suffix"]

        def marked(token: str) -> str:  # the end mark as one character
            return token.removesuffix(suffix) + END if token.endswith(suffix) else token

        self.ids = {marked(token): i for token, i in model["vocab"].items()}
        self.transducer = Transducer([(marked(a), marked(b)) for a, b in model["merges"]])
        self.splitter = Splitter(Tokenizer.from_str(definition), regex.compile(split["pattern"]["Regex"]), lower_case)
        written = chain(model["vocab"].items(), self.splitter.special.items())
        self.pieces = {i: token.encode("utf-8") for token, i in written}
        self.words = KeptWords(self)

    def encode_word(self, word: str) -> bytes:
        letters = to_letters(word)
        symbols = chain(letters[:-1], [letters[-1] + END])
        return pack(map(self.ids.__getitem__, self.transducer.stream(symbols)))

    def encode(self, text: str | None) -> bytes:
        return b"".join(b"".join(map(self.words.__getitem__, pieces)) if special is None else pack([special])
                        for special, pieces in self.splitter.parts(text or ""))

    def decode(self, ids: bytes, block: int = 1 << 16) -> str:
        decoder, numbers = Decoder(self.pieces, b" "), memoryview(ids).cast("I")
        return "".join(decoder.feed(numbers[i:i + block], i + block >= len(numbers))
                       for i in range(0, len(numbers), block))


class KeptWords(dict):
    """The packed ids of words met before."""

    def __init__(self, tokenizer: WordTokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[word] = self.tokenizer.encode_word(word)
        return ids


def pack(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def lower_case(text: str) -> str:
    """Composed and lower-cased character by character: a final sigma is like any other."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def with_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of each whole text, and ``decoded``, the text that they decode to.

    ``tokenizer_file`` is a lower-casing BPE definition with word-end marks
    (.json). Ids are packed as unsigned 32-bit little-endian numbers, as
    training reads them. Special tokens written inside a text get their ids, none
    are added at its ends. A null text has no ids and decodes to an empty text.
    Columns named ``ids`` and ``decoded`` are replaced.
    """
    spark = ready(docs)
    with open(tokenizer_file, encoding="utf-8") as f:
        known = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("ids binary, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(known.value)
        for texts in batches:
            for part in slices(texts.to_pylist(), SLICE_CHARS):
                ids = [tokenizer.encode(t) for t in part]
                decoded = [tokenizer.decode(i) for i in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                                 ["ids", "decoded"])

    both = unused_name(docs, "tokens")
    return docs.withColumn(both, encode(F.col(text))) \
        .withColumns({"ids": F.col(f"{both}.ids"), "decoded": F.col(f"{both}.decoded")}).drop(both)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per row of ``documents``: number of tokens and the SHA-256 of its packed ids and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of tokens and the SHA-256 of the packed ids and of the decoded text, by ``doc_id``."""
    return with_tokens(docs.select("doc_id", "text"), tokenizer_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
