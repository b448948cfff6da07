"""Token ids of texts under a byte-level BPE vocabulary, packed as training reads them."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable

import tiktoken
from tokenizers import Tokenizer

from shopflow.llm.pretokens import SETTLED, Splitter, to_bytes, to_letters
from shopflow.llm.token_count import PIECES

#: A run of blanks too long for the fast encoder.
LONG_BLANK = re.compile(r"\s{4096}")


def pack(ids: Iterable[int]) -> bytes:
    """Unsigned 32-bit little-endian numbers, one after the other."""
    return array("I", ids).tobytes()


def merge_ranks(definition: str) -> dict[bytes, int]:
    """The bytes and id of each token; an error if ids don't follow the order of merges, as the encoder needs."""
    model = json.loads(definition)["model"]
    merges = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merges]
    if ids != sorted(ids):
        raise ValueError("The ids of this vocabulary don't follow the order of its merges.")
    letters = [token for token in model["vocab"] if len(token) == 1]
    return {to_bytes(token): model["vocab"][token] for token in [*letters, *merges]}


class ByteTokenizer:
    """Encodes whole texts as the ``tokenizers`` library would.

    Special tokens written inside a text get their ids, none are added at its ends.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.splitter, self.model = Splitter(tokenizer, PIECES), tokenizer.model
        self.fast = tiktoken.Encoding("texts", pat_str=PIECES.pattern, special_tokens={},
                                      mergeable_ranks=merge_ranks(definition))

    def merged(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        if SETTLED.fullmatch(text) and not LONG_BLANK.search(text):
            return pack(self.fast.encode_ordinary(text))
        return pack(token.id for piece in self.splitter.pieces(text) for token in self.model.tokenize(to_letters(piece)))

    def encode(self, text: str | None) -> bytes:
        return b"".join(pack([self.splitter.special[part]]) if i % 2 else self.merged(part)
                        for i, part in enumerate(self.splitter.find_special.split(text or "")))
