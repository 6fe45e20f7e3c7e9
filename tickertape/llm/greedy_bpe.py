"""Byte-level BPE by guess and check: most words never go through the merges.

The longest token that fits is taken from left to right. Such a guess is what merging would give if no
two neighbouring tokens would merge across their boundary, which the history of both tokens tells. The
neighbours of many words are tested at once; only words that fail are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickertape.llm.chunked_bpe import small_batches
from tickertape.llm.storage import tokenizer_path
from tickertape.llm.tokens import SPLIT_PATTERN, byte_letters
from tickertape.sources.tables import read_table

# A piece always starts at a space before a character that no library counts as white space.
_SPANS = re.compile("(?= [^\\s\\x1c-\\x1f\\x85\\u180e\\u200b\\ufeff])")
_PIECES = regex.compile(SPLIT_PATTERN)
# Up to here, all Unicode versions agree on what is a letter, a number or white space.
_SETTLED = "ɏ"
# A character that stands for no byte.
_NO_BYTE = "\u0100"


class MergeHistory:
    """How each token of a merge list came about, to tell whether two tokens stay apart side by side."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self._size = max(vocabulary.values(), default=0) + 1
        left, right = (np.array([vocabulary[pair[side]] for pair in merges], np.int64) for side in (0, 1))
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        rank = np.arange(len(merges))
        self._made, self._left, self._right = (np.full(self._size, -1) for _ in range(3))
        self._made[merged], self._left[merged], self._right[merged] = rank, left, right
        if len(set(merged.tolist())) < len(merges) or (np.maximum(self._made[left], self._made[right]) >= rank).any():
            raise ValueError("every token needs one merge, listed after those of its parts")
        pairs = left * self._size + right
        order = np.argsort(pairs)
        self._pairs, self._ranks = np.append(pairs[order], -1), np.append(rank[order], 0)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging their joined text gives the same two again.

        Merging is followed backwards: the later made of the two neighbours at the boundary is taken
        apart, and the parts that meet there must not have had an earlier chance to merge.
        """
        apart = np.ones(len(left), bool)
        until = np.full(len(left), len(self._pairs))
        open_ = np.arange(len(left))
        while len(open_):
            pair = left * self._size + right
            at = np.searchsorted(self._pairs[:-1], pair)
            merges = (self._pairs[at] == pair) & (self._ranks[at] < until)
            apart[open_[merges]] = False
            made_left, made_right = self._made[left], self._made[right]
            go_on = ~merges & (np.maximum(made_left, made_right) >= 0)
            open_, left, right, made_left, made_right = (
                a[go_on] for a in (open_, left, right, made_left, made_right))
            # Of equal merges, the one further left comes first.
            split_left = made_left > made_right
            until = np.where(split_left, made_left, made_right + 1)
            left, right = np.where(split_left, self._right[left], left), np.where(split_left, right, self._left[right])
        return apart


class GreedyEncoder:
    """Encodes and decodes with a byte-level BPE file of the `tokenizers` library.

    Special tokens get no ids of their own: their strings in a text are ordinary text. The ids of up to
    `cache_spans` words and a batch's new ones are remembered.
    """

    def __init__(self, tokenizer_file: str, cache_spans: int = 500_000):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        self._history = MergeHistory(vocabulary, merges)
        self._letters = byte_letters()
        bytes_of = {letter: byte for byte, letter in self._letters.items()}
        self._bytes = {number: bytes(map(bytes_of.__getitem__, token)) for token, number in vocabulary.items()}
        self._longest = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            if len(self._model.tokenize(token)) == 1:
                self._longest.add_word(self._bytes[number].decode("latin-1"), number)
        self._longest.make_automaton()
        self._bytes |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
        self._spans, self._cache_spans = {"": b""}, cache_spans
        self.guessed = self.merged = 0  # pieces whose guess held, and pieces that were merged

    def _pieces(self, span: str) -> list[str]:
        """The split of a span."""
        if span.isascii() or max(span) <= _SETTLED:
            return [span] if span[1:].isalpha() and span[0] == " " else _PIECES.findall(span)
        return [span[start:end] for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(span)]

    def _merge(self, piece: str) -> bytes:
        tokens = self._model.tokenize(piece.translate(self._letters))
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces of the split."""
        if not pieces:
            return []
        # One character for each byte, so that tokens may end inside a letter.
        pieces = [piece if piece.isascii() else piece.encode().decode("latin-1") for piece in pieces]
        ends, tokens = np.array(list(self._longest.iter_long(_NO_BYTE.join(pieces))), np.int64).T
        starts = np.cumsum([0] + [len(piece) + 1 for piece in pieces])
        piece = np.searchsorted(starts, ends, "right") - 1
        inside = np.flatnonzero(piece[1:] == piece[:-1])
        apart = self._history.stay_apart(tokens[inside], tokens[inside + 1])
        failed = np.unique(piece[inside[~apart]])
        self.guessed += len(pieces) - len(failed)
        self.merged += len(failed)
        raw, cuts = tokens.astype("<u4").tobytes(), (4 * np.searchsorted(piece, np.arange(len(pieces) + 1))).tolist()
        ids = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        for number in failed.tolist():
            ids[number] = self._merge(pieces[number])
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        split = [_SPANS.split(text or "") for text in texts]
        if len(self._spans) > self._cache_spans:
            self._spans = {"": b""}
        new = list({span for spans in split for span in spans} - self._spans.keys())
        parts = [self._pieces(span) for span in new]
        pieces = list({piece for part in parts for piece in part})
        ids = dict(zip(pieces, self.encode_pieces(pieces), strict=True))
        self._spans.update((span, b"".join(map(ids.__getitem__, part))) for span, part in zip(new, parts, strict=True))
        return [b"".join(map(self._spans.__getitem__, spans)) for spans in split]

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        found = map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(found).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def greedy_encoder(tokenizer_file: str) -> GreedyEncoder:
    """The encoder of this Python process, shared by the tasks that it runs."""
    return GreedyEncoder(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) for every row of `docs` (doc_id, text).

    The ids are those of the `tokenizers` library, without special tokens. Null and empty texts have
    none. Repeated rows and null doc_ids stay; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = greedy_encoder(tokenizer_file)
        for batch in small_batches(batches):
            ids = encoder.encode(batch.column(1).to_pylist())
            yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, ids and text for every row of `encoded` (doc_id, ids)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = greedy_encoder(tokenizer_file)
        for batch in small_batches(batches):
            texts = [encoder.decode(ids.as_py()) for ids in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "ids": batch.column(1), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def text_digests(decoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of the decimal ids joined by commas and of the decoded text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = [np.frombuffer(value.as_py(), "<u4").tolist() for value in batch.column(1)]
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_sha256": [hashlib.sha256(",".join(map(str, i)).encode()).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(t.as_py().encode()).hexdigest() for t in batch.column(2)]})

    return decoded.select("doc_id", "ids", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def recoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with the English byte-level vocabulary and decode them again."""
    file = tokenizer_path("byte_bpe_50k.json")
    return text_digests(decode_documents(encode_documents(read_table(spark, base_dir, "documents"), file), file))
