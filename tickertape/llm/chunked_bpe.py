"""Byte-level BPE over rank files, where long texts are encoded in parallel.

A text longer than one chunk is cut into chunks that overlap. Each chunk is pre-tokenised by itself,
which may start in the middle of a piece, but soon falls in step with the chunk before it. At the first
boundary that both see in their overlap, the text is cut, and the parts are encoded apart.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.llm.storage import stored, tokenizer_path
from tickertape.llm.tokens import SPLIT_PATTERN
from tickertape.sources.tables import read_table

# A match that ends this close to the end of a chunk might go on in the text.
_UNSURE = 4


@lru_cache(maxsize=1)
def rank_encoding(ranks_file: str, pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding of a rank file, without special tokens."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(text: str, ranks_file: str, pattern: str = SPLIT_PATTERN) -> bytes:
    """The ids of one text as little-endian unsigned 32-bit integers."""
    return np.array(rank_encoding(ranks_file, pattern).encode_ordinary(text), dtype="<u4").tobytes()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so that few texts and ids are held at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def chunk_boundaries(chunk: str, step: int, last: bool, pattern: str) -> tuple[list[int], list[int]]:
    """Piece boundaries in the overlaps with the chunk before and the chunk after it.

    Both count from the start of their overlap. Boundaries after white space are left out, since
    a split pattern may treat white space at the end of a text in its own way.
    """
    ends = [match.end() for match in regex.finditer(pattern, chunk)]
    sure = len(chunk) if last else len(chunk) - _UNSURE
    ends = [end for end in ends if end <= sure and not chunk[end - 1].isspace()]
    overlap = len(chunk) - step
    return [end for end in ends if end < overlap or last], [end - step for end in ends if end >= step]


def encode_long_texts(texts: DataFrame, ranks_file: str, pattern: str, chunk_chars: int,
                      overlap_chars: int) -> DataFrame:
    """text_key (the SHA-256 of the text) and ids for each distinct text of `texts` (text)."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py()
                key = hashlib.sha256(text.encode()).digest()
                for number, at in enumerate(range(0, len(text), chunk_chars)):
                    yield pa.record_batch({
                        "text_key": pa.array([key], pa.binary()), "number": pa.array([number], pa.int32()),
                        "last": [at + chunk_chars >= len(text)],
                        "chunk": [text[at : at + chunk_chars + overlap_chars]]})

    def boundaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [chunk_boundaries(chunk, chunk_chars, last, pattern)
                     for chunk, last in zip(batch["chunk"], batch["last"], strict=True)]
            yield batch.assign(before=[f[0] for f in found], after=[f[1] for f in found])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row in batch.itertuples():
                if row.stitched:
                    end = None if row.last else chunk_chars + int(row.stop)
                    parts.append(encode_text(row.chunk[int(row.start) : end], ranks_file, pattern))
                else:
                    parts.append(row.chunk[:chunk_chars].encode())
            yield batch[["text_key", "number", "stitched"]].assign(part=parts)

    def join_parts(group: pd.DataFrame) -> pd.DataFrame:
        whole = b"".join(group.sort_values("number")["part"])
        if not group["stitched"].iloc[0]:
            whole = encode_text(whole.decode(), ranks_file, pattern)
        return pd.DataFrame({"text_key": [group["text_key"].iloc[0]], "ids": [whole]})

    schema = "text_key binary, number int, last boolean, chunk string"
    distinct = (texts.mapInArrow(chunks, schema).groupBy("text_key", "number")
                .agg(F.first("last").alias("last"), F.first("chunk").alias("chunk")))
    seen = stored(distinct.mapInPandas(boundaries, schema + ", before array<int>, after array<int>"), "chunks")
    along = Window.partitionBy("text_key").orderBy("number")
    cuts = (seen.select("text_key", "number", "last", "before", "after")
            .withColumn("stop", F.array_min(F.array_intersect("after", F.lead("before").over(along))))
            .withColumn("start", F.coalesce(F.lag("stop").over(along), F.lit(0)))
            .withColumn("stitched", F.min(F.col("last") | F.col("stop").isNotNull())
                        .over(Window.partitionBy("text_key")))
            .select("text_key", "number", "start", "stop", "stitched"))
    parts = seen.drop("before", "after").join(cuts, ["text_key", "number"]).mapInPandas(
        encode, "text_key binary, number int, stitched boolean, part binary")
    return parts.groupBy("text_key").applyInPandas(join_parts, "text_key binary, ids binary")


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN,
                     chunk_chars: int = 50_000, overlap_chars: int = 1_000) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) for every row of `docs` (doc_id, text).

    Each match of the split pattern is encoded by itself with the ranks of `ranks_file`, without
    special tokens. Null and empty texts have no ids. Repeated rows stay; other columns are
    ignored. Texts of up to `chunk_chars` characters are one chunk and need no stitching; a text
    whose chunks don't fall in step within their overlap is encoded as a whole.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = [encode_text(text.as_py() or "", ranks_file, pattern) for text in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary())})

    docs = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    encoded = encode_long_texts(docs.where(long).select("text"), ranks_file, pattern, chunk_chars, overlap_chars)
    keys = docs.where(long).select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_key"))
    return docs.where(~long).mapInArrow(encode, "doc_id long, ids binary").union(
        keys.join(encoded, "text_key").select("doc_id", "ids"))


def decode_ids(ids: bytes, ranks_file: str, pattern: str = SPLIT_PATTERN) -> bytes:
    """The bytes that the ids stand for, one after the other."""
    return rank_encoding(ranks_file, pattern).decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())


def round_trip_digests(encoded: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of the ids and of the bytes that they decode to."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = [value.as_py() for value in batch.column(1)]
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(decode_ids(i, ranks_file, pattern)).hexdigest()
                                            for i in ids], pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with the multilingual ranks and decode them again."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return round_trip_digests(encode_documents(read_table(spark, base_dir, "documents"), ranks), ranks)
