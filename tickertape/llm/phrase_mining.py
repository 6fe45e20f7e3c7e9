"""Collocations: phrases whose words occur together far more often than apart.

Phrases of all lengths are counted side by side. The documents are dealt into shards that are scanned
in turn, over and over. A longer phrase is counted from the first shard at whose start both phrases that
it extends by a word are known to be frequent, and it is dropped after one full cycle unless it has become
frequent itself. One last scan then counts the frequent phrases exactly, word for word.

The scans compare 64-bit hashes. Which phrases are frequent is kept in a bit field of fixed size: a phrase
that only shares its bit with a frequent one costs some work, but changes no count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.llm.storage import stored
from tickertape.sources.tables import read_table

LONGEST = 4
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# The inverse of _BASE modulo 2**64, so that a sum of powers can be moved to power 0.
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

# What a byte of a text is: part of a word, a space within a piece, or the end of a piece.
_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of the values."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


class Words:
    """The words of texts, each with a hash that also depends on the text's language."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        raw = np.frombuffer(b"\n".join(texts), np.uint8)
        self.bytes, kind = _LOWER[raw], _KIND[raw]
        edges = np.flatnonzero(np.diff(np.pad((kind == _WORD).astype(np.int8), 1)))
        self.start, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == _BREAK)[self.start]
        self.langs = sorted(set(langs))
        number = np.array([self.langs.index(lang) for lang in langs], np.int64)
        begins = np.cumsum([0] + [len(text) + 1 for text in texts[:-1]])
        self.lang = number[np.searchsorted(begins, self.start, "right") - 1]
        # A word is a number to the base _BASE: a difference of running sums, moved to power 0.
        powers, back = (np.cumprod(np.append(np.uint64(1), np.full(len(raw), base))) for base in (_BASE, _BASE_INVERSE))
        sums = np.append(np.uint64(0), np.cumsum((self.bytes + np.uint64(1)) * powers[:-1]))
        seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in self.langs], np.uint64)
        self.hash = _mixed((sums[self.end] - sums[self.start]) * back[self.start] ^ seeds[self.lang])

    def longer(self, at: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases one word longer than those of `length` words that start `at` the given words.

        A phrase needs both phrases that it extends, at its first and at its second word. Returns where
        the longer ones start, their hashes, and the places of the first of the two in `at`.
        """
        both = np.flatnonzero(np.diff(at) == 1)
        both = both[self.piece[at[both]] == self.piece[at[both] + length]]
        start = at[both]
        return start, _mixed(hashes[both] * _STEP + self.hash[start + length]), both

    def text(self, at: int, length: int) -> str:
        words = zip(self.start[at : at + length], self.end[at : at + length])
        return b" ".join(self.bytes[start:end].tobytes() for start, end in words).decode()


def words_of(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[Words]:
    """The words of all rows (text, lang), some megabytes at a time; longer texts are cut where pieces end."""
    cut = re.compile(rb"(?s).{1,%d}[.,;:!?\n-\r]|.+" % size)
    texts, langs, held = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
            text = (text.as_py() or "").encode()
            for part in cut.findall(text) if len(text) > size else [text]:
                texts.append(part)
                langs.append(lang)
                held += len(part)
                if held >= size:
                    yield Words(texts, langs)
                    texts, langs, held = [], [], 0
    if texts:
        yield Words(texts, langs)


def marked(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set in a field; its highest bits say where."""
    place = hashes >> np.uint64(64 - (len(field).bit_length() + 2))
    return (field[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def packed_hashes(hashes: np.ndarray) -> bytes:
    """The highest five bytes of each hash; phrases that these confuse are told apart by the last scan."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def unpacked_hashes(packed: bytes) -> np.ndarray:
    return np.pad(np.frombuffer(packed, np.uint8).reshape(-1, 5), ((0, 0), (3, 0))).view("<u8").ravel()


def scan_shard(shard: DataFrame, frequent: Broadcast, finished: Broadcast | None, parts: int) -> DataFrame:
    """Count the phrases of a shard (text, lang) that are due, by hash.

    Due are phrases that are not frequent yet, that extend two frequent ones, and that didn't one cycle ago
    (`finished`, the field of that time; null in the first cycle, in which words are due as well). Returns
    rows of sorted hashes with their counts, up to 255, for each of `parts` ranges of hashes.
    """

    def pack(found: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        counts = np.minimum(counts, 255).astype(np.uint8)
        bounds = np.arange(1, parts, dtype=np.uint64) << np.uint64(64 - (parts.bit_length() - 1)) if parts > 1 else []
        cuts = [0, *np.searchsorted(hashes, bounds), len(hashes)]
        ranges = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return pa.record_batch({"part": pa.array(range(parts), pa.int32()),
                                "hashes": [packed_hashes(hashes[r]) for r in ranges],
                                "counts": [counts[r].tobytes() for r in ranges]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = frequent.value, finished and finished.value
        found, held = [], 0
        for words in words_of(batches):
            at, hashes = np.arange(len(words.hash)), words.hash
            over = np.full(len(at), before is not None)
            for length in range(1, LONGEST + 1):
                known = marked(now, hashes)
                found.append(hashes[~known & ~over])
                held += len(found[-1])
                if length < LONGEST:
                    # What longer phrases could extend one cycle ago, they have been counted with.
                    then = over[known] if before is None else over[known] & marked(before, hashes[known])
                    at, hashes, first = words.longer(at[known], hashes[known], length)
                    over = then[first] & then[first + 1]
            if held > 4_000_000:
                yield pack(found)
                found, held = [], 0
        if held:
            yield pack(found)

    return shard.select("text", "lang").mapInArrow(count, "part int, hashes binary, counts binary")


def newly_frequent(counts: DataFrame, least: int, parts: int, field_bytes: int) -> np.ndarray:
    """A field of the phrases whose counts add up to `least`; each range of hashes gives its share of it."""

    def mark(part: pd.DataFrame) -> pd.DataFrame:
        hashes = unpacked_hashes(b"".join(part["hashes"]))
        counts = np.frombuffer(b"".join(part["counts"]), np.uint8)
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else order
        reached = hashes[first[np.add.reduceat(counts, first) >= least]] if len(hashes) else hashes
        bits = np.zeros(8 * field_bytes // parts, np.uint8)
        bits[(reached >> np.uint64(64 - (field_bytes.bit_length() + 2))) & np.uint64(len(bits) - 1)] = 1
        return pd.DataFrame({"part": part["part"].iloc[:1], "field": [np.packbits(bits, bitorder="little").tobytes()]})

    field = np.zeros((parts, field_bytes // parts), np.uint8)
    for row in counts.groupBy("part").applyInPandas(mark, "part int, field binary").toLocalIterator():
        field[row.part] = np.frombuffer(row.field, np.uint8)
    return field.ravel()


def frequent_phrases(docs: DataFrame, least: int, shards: int, field_bits: int | None) -> np.ndarray:
    """A field that marks at least the phrases (1 to 4 words) that occur `least` times in a language.

    It has a bit for every 32 bytes of text, unless `field_bits` sets the power of two, but 128 MB at most.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    field_bits = field_bits or min(30, max(10, int(size // 32).bit_length()))
    parts = 2 ** min(field_bits - 3, int(size // 32_000_000).bit_length())
    context = docs.sparkSession.sparkContext
    field, counts, changed, step = np.zeros(2 ** (field_bits - 3), np.uint8), [], 0, 0
    fields = [context.broadcast(field)]
    while step < min(changed + shards, LONGEST * shards):
        shard = docs.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == step % shards)
        finished = fields.pop(0) if step >= shards else None
        counts.append(stored(scan_shard(shard, fields[-1], finished, parts), "phrase-counts"))
        if finished:
            finished.destroy()
        # No phrase is counted for longer than a cycle.
        recent = reduce(DataFrame.union, counts[-shards:])
        more = field | newly_frequent(recent, least, parts, len(field))
        step += 1
        changed = step if (more != field).any() else changed
        field = more
        fields.append(context.broadcast(field))
    for old in fields:
        old.destroy()
    return field


def exact_counts(docs: DataFrame, field: np.ndarray) -> DataFrame:
    """lang, phrase, length and n of all marked phrases, and the number of all words with length 0."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in words_of(batches):
            rows = [(words.langs[lang], "", 0, n) for lang, n in enumerate(np.bincount(words.lang).tolist())]
            at, hashes = np.arange(len(words.hash)), words.hash
            for length in range(1, LONGEST + 1):
                if length > 1:
                    at, hashes, _ = words.longer(at, hashes, length - 1)
                known = marked(shared.value, hashes)
                at, hashes = at[known], hashes[known]
                _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                rows += [(words.langs[words.lang[i]], words.text(i, length), length, k)
                         for i, k in zip(at[first].tolist(), n.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), [pa.string(), pa.string(), pa.int32(), pa.int64()])] if rows else
                [pa.array([], kind) for kind in (pa.string(), pa.string(), pa.int32(), pa.int64())],
                ["lang", "phrase", "length", "n"])

    found = docs.select("text", "lang").mapInArrow(count, "lang string, phrase string, length int, n long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def score_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r and score of the phrases of two words or more in `counts`.

    Each phrase is judged by its weakest cut: a is its count, l and r are those of the two parts. Left
    out are phrases that a phrase one word longer accounts for in four fifths of all cases or more; no
    phrase longer than that could, if that one doesn't.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"))
    inner = phrases.where("length > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("length") - 1), " "),
        F.array_join(F.slice(words, F.lit(2), F.col("length") - 1), " "))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")
    cuts = kept.select("lang", "phrase", "length", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    sides = cuts.select("lang", "phrase", "a", "k", F.posexplode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("length") - F.col("k")), " "))).alias("side", "part"))
    # A frequent word ends many phrases; adaptive execution splits its share of the join.
    found = sides.join(counts.where("length > 0").select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
    judged = found.groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("n"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("n"))).alias("r"))
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)")
    weakest = judged.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 30, top: int = 2_000, shards: int = 2, field_bits: int | None = None) -> DataFrame:
    """The `top` collocations of each language in `docs` (text, lang), best first.

    Texts are lower-cased (A to Z) and end a piece at punctuation and line breaks; phrases are 2 to 4
    words within a piece that occur at least `least` times (at most 255). Returns lang, rank, phrase, its
    count a, the counts l and r of the parts at its weakest cut, the number n of all words of the
    language, and the score, floor(2,000,000 * a / (l + r)). Ties go to the more frequent phrase, then to the
    lesser in byte order. A null lang counts as `und`, a null text as empty; repeated rows count as
    often as they come, and other columns are ignored.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    field = frequent_phrases(docs, least, shards, field_bits)
    counts = stored(exact_counts(docs, field).where(F.col("n") >= F.when(F.col("length") > 0, least).otherwise(0)), "phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(counts.where("length = 0").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collocations of all documents."""
    return collocations(read_table(spark, base_dir, "documents"))
