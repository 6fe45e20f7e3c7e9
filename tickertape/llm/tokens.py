"""Token ids of whole texts by a byte-level `tokenizers` file, at cache speed."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import lru_cache

import regex

# A byte-level pre-tokeniser always starts a new piece at a space that is followed by a character
# other than white space, so a text can be cut there and each cut encoded by itself. The class
# excludes every character that any Unicode version or library counts as white space.
_CUT = re.compile(" (?=[^\\s\\x1c-\\x1f\\x85\\u180e\\u200b\\ufeff])")

# The split pattern of byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = regex.compile(SPLIT_PATTERN)

# Up to here, all Unicode versions agree on what is a letter, a number or white space.
_SETTLED = "ɏ"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(0x100 + rest.index(byte)) if byte in rest else chr(byte) for byte in range(256)}


class _Remembered(dict):
    """Values of `compute` by key: those used in the last one or two spans of `size` new keys."""

    def __init__(self, compute: Callable[[str], bytes], size: int):
        super().__init__()
        self._compute, self._size, self._older = compute, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class _LooseSpace(ValueError):
    """A space that does not start a piece."""


class TokenEncoder:
    """Encodes texts with a byte-level tokenizer file, remembering the ids of recent words.

    Words repeat, so most of a text is looked up. `cache_words` bounds the memory of the cache.
    """

    def __init__(self, tokenizer_file: str, cache_words: int = 500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self._marks = {mark: self._piece_ids(mark) for mark in ".,"}
        self._words = _Remembered(self._word_ids, cache_words)

    def _piece_ids(self, piece: str) -> bytes:
        tokens = self._model.tokenize(piece.encode().decode("latin-1").translate(self._letters))
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _span_ids(self, text: str) -> bytes:
        if text.isascii() or max(text) <= _SETTLED:
            return b"".join(map(self._piece_ids, _PIECES.findall(text)))
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word_ids(self, word: str) -> bytes:
        """The ids of a space and the word after it."""
        if not word or word[0].isspace() or word[0] in "\u180e\u200b\ufeff":
            raise _LooseSpace
        if word[-1] in ".," and word[:-1].isalpha():
            return self._words[word[:-1]] + self._marks[word[-1]]
        return self._span_ids(" " + word)

    def encode(self, text: str | None) -> bytes:
        """The ids of the text as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return self._span_ids(first) + b"".join(map(self._words.__getitem__, rest))
        except _LooseSpace:
            first, *rest = _CUT.split(text)
            return self._span_ids(first) + b"".join(map(self._words.__getitem__, rest))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> TokenEncoder:
    """The encoder of this Python process, so that the tasks that it runs share the cache."""
    return TokenEncoder(tokenizer_file)


def vocabulary_size(tokenizer_file: str) -> int:
    """Number of ids that the tokenizer file can give, added tokens included."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True)
