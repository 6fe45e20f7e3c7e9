"""Token files, packing and chunked BPE against direct encoding of the same texts."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickertape.llm import chunked_bpe, greedy_bpe, packing, token_files
from tickertape.llm.storage import new_folder, tokenizer_path
from tickertape.llm.tokens import TokenEncoder

# Made-up texts: odd white space, contractions, a special token's string, other scripts and a long one.
TEXTS = [
    "The quick brown fox.", None, "", " ", "a  b\n\n  c 's don't  'll \x1c y", "<|endoftext|> as text",
    "été ½ ª １２ 日本語の文章です。", "\t tab  \n", "naïve words " * 3_000, "x" * 5_000, "The quick brown fox.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(10 - i, text, "tokens", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return {10 - i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(TEXTS)}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_cached_encoder_equals_the_tokenizer(expected):
    encoder = TokenEncoder(tokenizer_path("byte_bpe_50k.json"), cache_words=3)  # so that the cache turns over
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected[10 - i]


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1_003, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == (1_003 * bits + 7) // 8
    assert (token_files.unpack_ids(packed, bits, 1_003) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, docs, expected):
    path = new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), block_tokens=50)
    rows = token_files.document_checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(expected)
    start = 0
    for row in rows:
        ids = [*expected[row.doc_id], 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_parts_of_token_files(spark, docs, expected):
    path = new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), block_tokens=50)
    blocks = token_files.read_token_files(spark, path)
    whole = [i for doc_id in sorted(expected) for i in [*expected[doc_id], 0]]
    for start, stop in ((0, 1), (3, 61), (45, 900), (len(whole) - 2, None), (7, 7)):
        rows = token_files.read_tokens(blocks, start, stop).orderBy("start").collect()
        assert [i for row in rows for i in row.ids] == whole[start:stop]
    rows = token_files.read_tokens(blocks, doc_ids=[10, 3, 999]).collect()
    assert {row.doc_id: row.ids for row in rows} == {i: [*expected[i], 0] for i in (10, 3)}


def test_pieces_cover_documents_and_fill_sequences(docs, expected):
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=256).toPandas()
    for doc_id, part in rows.sort_values("start").groupby("doc_id"):
        ids = [*expected[doc_id], 1]
        assert part["length"].sum() == len(ids) and set(part["doc_tokens"]) == {len(ids)}
        assert all(crc(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in part.itertuples())
    assert set(rows["doc_id"]) == set(expected)
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == (part["length"].cumsum() - part["length"]).tolist()
        assert part["length"].sum() <= 256


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = np.random.default_rng(0).integers(1, 100, 400)
    bins, free = packing.first_fit_decreasing(lengths, 100), []
    for item in np.argsort(-lengths, kind="stable"):
        place = next((b for b, room in enumerate(free) if room >= lengths[item]), len(free))
        free[place:] = [*free[place:], 100] if place == len(free) else free[place:]
        free[place] -= lengths[item]
        assert bins[item] == place


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(50_000, 1_000), (300, 40), (60, 20)])
def test_stitched_chunks_give_the_ids_of_the_whole_text(docs, chunk_chars, overlap_chars):
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = chunked_bpe.encode_documents(docs, ranks, chunk_chars=chunk_chars, overlap_chars=overlap_chars)
    rows = chunked_bpe.round_trip_digests(encoded, ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[10 - row.doc_id] or ""
        ids = chunked_bpe.encode_text(text, ranks)
        assert (row.n_tokens, row.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_guessed_tokens_give_the_ids_of_the_library():
    """Runs of few characters, where most guesses fail, and joined tokens, where most hold."""
    file, draw = tokenizer_path("byte_bpe_50k.json"), random.Random(5)
    tokenizer, encoder = Tokenizer.from_file(file), greedy_bpe.GreedyEncoder(file, cache_spans=10)
    vocabulary = [token.replace("Ġ", " ") for token in tokenizer.get_vocab() if token.replace("Ġ", "").isascii()]
    texts = ["".join(draw.choices(kind, k=draw.randrange(60))) for kind in ("aA ", "=-*", "thein é", vocabulary)
             for _ in range(500)] + ["a" * n + "=" * n for n in range(100)]
    texts = [text for text in texts if "<|endoftext|>" not in text]
    for at in range(0, len(texts), 700):
        part = texts[at : at + 700]
        ids = encoder.encode(part)
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [
            e.ids for e in tokenizer.encode_batch(part, add_special_tokens=False)]
        assert [encoder.decode(i) for i in ids] == part
    assert encoder.guessed > 500 and encoder.merged > 500


def test_documents_are_encoded_and_decoded(docs, expected):
    file = tokenizer_path("byte_bpe_50k.json")
    docs = docs.union(docs.where("doc_id = 10"))  # a repeated row
    rows = greedy_bpe.text_digests(greedy_bpe.decode_documents(greedy_bpe.encode_documents(docs, file), file)).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.n_tokens == len(expected[row.doc_id])
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, expected[row.doc_id])).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[10 - row.doc_id] or "").encode()).hexdigest()


def test_merges_must_follow_their_parts():
    with pytest.raises(ValueError):
        greedy_bpe.MergeHistory({"a": 0, "ab": 1, "b": 2, "abb": 3}, [("ab", "b"), ("a", "b")])


def test_empty_tables(spark, docs):
    none, file = docs.limit(0), tokenizer_path("byte_bpe_50k.json")
    path = new_folder(spark, "test-tokens")
    token_files.write_token_files(none, path, file)
    assert token_files.document_checksums(token_files.read_token_files(spark, path)).count() == 0
    assert packing.pack_documents(none, file).count() == 0
    assert greedy_bpe.encode_documents(none, file).count() == 0
    assert chunked_bpe.encode_documents(none, tokenizer_path("byte_bpe_multi_50k.tiktoken")).count() == 0
