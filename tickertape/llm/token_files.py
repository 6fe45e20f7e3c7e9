"""Token-id files: ids in the fewest bits that the vocabulary needs, in blocks of whole documents.

A folder of token files holds one Parquet file per range of document ids, in ascending order. Each
row is a block: `payload` packs the ids of `doc_ids` one after the other, `bits` bits each, lowest
bit first; `doc_tokens` holds each document's number of ids, `position` the ids before the block in
its file and `file_no` the file's place. A reader unpacks a block with a few numpy operations, and
finds any document or token position from the small columns without touching other payloads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.storage import new_folder, tokenizer_path
from tickertape.llm.tokens import shared_encoder, vocabulary_size
from tickertape.sources.tables import read_table

BLOCK_SCHEMA = (
    "file_no int, position long, bits int, n_tokens long, doc_ids array<bigint>, "
    "doc_tokens array<bigint>, payload binary"
)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned ids below 2**bits without gaps, lowest bit first; the last byte is zero-filled."""
    groups = -(-len(ids) // 8)
    padded = np.zeros(groups * 8, dtype=np.uint64)
    padded[: len(ids)] = ids
    out = np.zeros((groups, bits), dtype=np.uint8)
    for k in range(8):  # eight ids fill `bits` whole bytes
        first, shift = divmod(k * bits, 8)
        value = padded[k::8] << np.uint64(shift)
        for byte in range((shift + bits + 7) // 8):
            out[:, first + byte] |= (value >> np.uint64(8 * byte)).astype(np.uint8)
    return out.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(payload: bytes, bits: int, count: int) -> np.ndarray:
    """The `count` ids that `pack_ids` packed, as unsigned 32-bit integers."""
    groups = -(-count // 8)
    raw = np.zeros(groups * bits, dtype=np.uint8)
    raw[: len(payload)] = np.frombuffer(payload, np.uint8)
    raw = raw.reshape(groups, bits)
    out = np.empty((groups, 8), dtype=np.uint32)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = np.zeros(groups, dtype=np.uint64)
        for byte in range((shift + bits + 7) // 8):
            value |= raw[:, first + byte].astype(np.uint64) << np.uint64(8 * byte)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64(2**bits - 1)
    return out.reshape(-1)[:count]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      block_tokens: int = 1 << 16) -> None:
    """Encode `docs` (doc_id, text) and write their token files, in ascending doc_id, to `path`.

    Each document's ids end with `end_id`. A null or empty text is a document of that id alone.
    Repeated doc_ids stay, ordered by a hash of the text. Other columns are ignored. A block closes once it holds
    `block_tokens` ids, so only a longer document makes a longer block.
    """
    bits = max(vocabulary_size(tokenizer_file) - 1, end_id, 1).bit_length()
    end = np.array([end_id], dtype="<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = shared_encoder(tokenizer_file)
        file_no, position = TaskContext.get().partitionId(), 0
        doc_ids, counts, parts = [], [], []

        def block() -> pa.RecordBatch:
            nonlocal position, doc_ids, counts, parts
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            row = [file_no, position, bits, len(ids), doc_ids, counts, pack_ids(ids, bits)]
            position += len(ids)
            doc_ids, counts, parts = [], [], []
            types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary()]
            names = ["file_no", "position", "bits", "n_tokens", "doc_ids", "doc_tokens", "payload"]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                counts.append(len(ids) // 4)
                parts.append(ids)
                held += len(ids) // 4
                if held >= block_tokens:
                    yield block()
                    held = 0
        if doc_ids:
            yield block()

    spark = docs.sparkSession
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    order = ["doc_id", F.xxhash64("text")]
    ordered = (docs.select("doc_id", "text").repartitionByRange(files, *order)
               .sortWithinPartitions(*order))
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a folder of token files, each with `start`, the ids of all blocks before it."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens")).collect()
    before, total = [], 0
    for file_no, tokens in sorted(sizes):  # one row per file
        before.append((file_no, total))
        total += tokens
    files = spark.createDataFrame(before, "file_no int, file_start long")
    return (blocks.join(F.broadcast(files), "file_no")
            .withColumn("start", F.col("file_start") + F.col("position")).drop("file_start"))


def unpack_part(payload: bytes, bits: int, first: int, last: int) -> np.ndarray:
    """The ids of a block from place `first` up to `last`, without unpacking those before them."""
    whole = first - first % 8  # eight ids fill whole bytes
    part = payload[whole * bits // 8 : -(-last * bits // 8)]
    return unpack_ids(part, bits, last - whole)[first - whole :]


def read_tokens(blocks: DataFrame, start: int = 0, stop: int | None = None, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start and ids of the documents, or parts of them, between two places of all ids.

    With `doc_ids`, only those documents. Blocks that hold none of them are skipped, and of the others
    only the ids asked for are unpacked.
    """
    stop = 2**62 if stop is None else stop
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.lit(list(wanted)).cast("array<long>")))
    blocks = blocks.where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in batch.to_pylist():
                at = block["start"]
                for doc_id, n in zip(block["doc_ids"], block["doc_tokens"], strict=True):
                    first, last = max(at, start), min(at + n, stop)
                    if first < last and (wanted is None or doc_id in wanted):
                        ids = unpack_part(block["payload"], block["bits"], first - block["start"], last - block["start"])
                        rows.append({"doc_id": doc_id, "start": first, "ids": ids.tolist()})
                    at += n
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.list_(pa.int64())}))

    return blocks.select("start", "bits", "doc_ids", "doc_tokens", "payload").mapInArrow(
        parts, "doc_id long, start long, ids array<long>")


def document_checksums(blocks: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the crc32 of the ids of every document in the blocks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["payload"], row["bits"], row["n_tokens"]).astype("<u4", copy=False)
                counts = np.array(row["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(counts)
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["start"] + ends - counts,
                    "n_tokens": counts,
                    "ids_crc32": pa.array([zlib.crc32(ids[end - n : end]) for end, n
                                           in zip(ends, counts, strict=True)], pa.int64()),
                })

    columns = ["start", "bits", "n_tokens", "doc_ids", "doc_tokens", "payload"]
    return blocks.select(*columns).mapInArrow(
        rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token files of all documents and list, from them, where each document lies."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path,
                      tokenizer_path("byte_bpe_50k.json"))
    return document_checksums(read_token_files(spark, path))
