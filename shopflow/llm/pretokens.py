"""Splitting texts into the pieces within which a BPE tokenizer merges."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from tokenizers import Tokenizer

#: Characters whose letter, digit and space classes every Unicode version in use agrees on:
#: Latin to Cyrillic, punctuation, symbols, Chinese, kana, Hangul and full-width forms.
SETTLED = re.compile("[\\0-ͷЀ-ԯḀ-ỿ -⁤₠-₿←-⏿─-⭳"
                     "　-〿ぁ-ゖ゙-ヿ一-鿯가-힣！-ﾾ]*")


def byte_letters() -> list[str]:
    """The visible letter by which byte-level vocabularies write each byte value."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


LETTERS = dict(enumerate(byte_letters()))
BYTES = {ord(letter): b for b, letter in LETTERS.items()}


def to_letters(piece: str) -> str:
    return piece.encode("utf-8").decode("latin-1").translate(LETTERS)


def to_bytes(letters: str) -> bytes:
    return letters.translate(BYTES).encode("latin-1")


class Splitter:
    """Splits texts as a tokenizer of the ``tokenizers`` library does.

    ``pattern`` finds the pieces of a text already put through ``normalize``.
    Both are fast equals of the tokenizer's own steps for settled characters;
    the tokenizer's steps take the texts that have any other.
    """

    def __init__(self, tokenizer: Tokenizer, pattern, normalize: Callable[[str], str] = str):
        self.tokenizer, self.pattern, self.normalize = tokenizer, pattern, normalize
        special = tokenizer.get_added_tokens_decoder()
        self.special = {token.content: i for i, token in special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.find_special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")" if special else "(?!)()")

    def parts(self, text: str) -> Iterator[tuple[int | None, list[str]]]:
        """In order: the id of a special token (with no pieces), or None and the pieces of the text between."""
        for i, part in enumerate(self.find_special.split(text)):
            if i % 2:
                yield self.special[part], []
            elif part:
                yield None, self.pieces(part)

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or SETTLED.fullmatch(text):
            return self.pattern.findall(self.normalize(text))
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
