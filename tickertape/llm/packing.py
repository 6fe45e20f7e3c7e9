"""Pack token sequences of fixed length from documents with little padding.

Documents are cut into full-length pieces and a rest. Pieces are dealt to randomised groups of
bounded size, and each group is packed by itself: first-fit decreasing, where a tournament tree
over the bins' free space finds the first bin that a piece fits in.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.storage import tokenizer_path
from tickertape.llm.tokens import shared_encoder
from tickertape.sources.tables import read_table

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: longest first, each into the first bin with room.

    Lengths are between 1 and the capacity; equal lengths go in the given order.
    """
    leaves = 1 << max(len(lengths) - 1, 1).bit_length()
    free = [capacity] * (2 * leaves)  # node k holds the most free space below it; bins are leaves
    bins = np.empty(len(lengths), dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            node += free[node] < need
        bins[item] = node - leaves
        free[node] -= need
        while node > 1:
            node //= 2
            best = max(free[2 * node], free[2 * node + 1])
            if free[node] == best:
                break
            free[node] = best
    return bins


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encode `docs` (doc_id, text), end each with `end_id`, and cut them every `capacity` ids."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows
                                  else [pa.array([], pa.int64())] * 5, names)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048,
                   group_documents: int = 20_000) -> DataFrame:
    """Where each piece of each document (doc_id, text) lies in sequences of `capacity` ids.

    Returns doc_id, start and length of the piece in its document, the crc32 of its ids, the
    document's number of ids, sequence_id, and the piece's offset in its sequence, where pieces
    follow each other without gaps. A null or empty text is a document of `end_id` alone. Repeated
    documents are packed as often as they come; other columns are ignored. `group_documents` bounds
    the documents that are packed together, so a group leaves at most one sequence badly filled.
    """
    groups = max(1, -(-docs.count() // group_documents))

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "ids_crc32"], kind="stable")
        bins = first_fit_decreasing(pieces["length"].to_numpy(), capacity)
        pieces["sequence_id"] = (pieces["pack"].to_numpy() << 32) + bins
        pieces["offset"] = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
        return pieces.drop(columns="pack")

    dealt = cut_documents(docs, tokenizer_file, end_id, capacity).withColumn(
        "pack", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack").applyInPandas(
        pack, PIECE_SCHEMA + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
