"""Tests for token files, checked against the reference tokenizer and an uncompressed ID list."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowgraft.errors import InputError, OutputError
from rowgraft.llm.byte_level import DEFAULT_TOKENIZER, HuggingFaceEncoder
from rowgraft.llm.queries import token_file_report
from rowgraft.llm.token_files import TokenFiles, write_token_files
from rowgraft.llm.token_shard import TokenShard
from rowgraft.llm.wavelet_matrix import WaveletMatrix
from tests.comparing import to_multiset, session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    load_sample_rows,
    vocabulary_path,
)


def reference_token_ids(texts: list, name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("length", "kinds"),
    [(1, 1), (512, 2), (513, 5), (3000, 256), (3000, 257), (200_000, 70_000)],
)
def test_wavelet_matrix_queries_match_uncompressed_array(length, kinds):
    rng = np.random.default_rng(length)
    ids = 3 * rng.permutation(np.arange(length) % kinds)
    shard = TokenShard(pa.array(["only"]), np.array([0, length]), WaveletMatrix.of(ids))
    matrix = TokenShard.from_bytes(shard.to_bytes()).matrix
    positions = rng.integers(0, length, 500)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token_id in (*ids[:3], 1, 10**9):
        assert np.array_equal(
            matrix.occurrences(token_id), np.flatnonzero(ids == token_id)
        )
        start, end = sorted(rng.integers(0, length + 1, 2))
        assert matrix.count(token_id, start, end) == (ids[start:end] == token_id).sum()


def test_shard_is_compressed_and_detects_corruption():
    ids = np.random.default_rng(1).zipf(1.5, 50_000) % 50_000
    content = TokenShard(
        pa.array([1]), np.array([0, len(ids)]), WaveletMatrix.of(ids)
    ).to_bytes()
    assert len(content) < len(ids)
    # Simulate corruption by flipping a bit or truncating the shard.
    bit_flipped = content[:-9] + bytes([content[-9] ^ 1]) + content[-8:]
    for corrupted in (b"", content[:8], content[:-1], bit_flipped):
        with pytest.raises(InputError):
            TokenShard.from_bytes(corrupted)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_fragment_encoding_matches_reference_under_memory_pressure(name, monkeypatch):
    monkeypatch.setattr("rowgraft.llm.fragments.MEMORY_BYTES", 20_000)
    rng = random.Random(2)
    parts = [
        *" \n\n\t\r\x1c\x85\xa0\u2003\u3000\u180e.,'|<”é世5s",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)]
    encoder = HuggingFaceEncoder(vocabulary_path(name).read_bytes())
    batches = (
        encoder.encode(pa.array(texts[start : start + 500]))
        for start in range(0, 4000, 500)
    )
    assert [
        ids for batch in batches for ids in batch.to_pylist()
    ] == reference_token_ids(texts, name)


def test_token_files_store_all_rows_in_order_and_support_queries(
    spark, documents, tmp_path
):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a!b ! !",
        *(random_text(rng, 40) for _ in range(80)),
        random_text(rng, 20_000),
    ]
    rows = [(None, "no key"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    output_dir = tmp_path / "with space"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        unordered_df = documents(rng.sample(rows, len(rows)))
        write_token_files(unordered_df, output_dir, end_id=0, shard_tokens=300)
    (output_dir / "tokens-of-a-lost-task.wavelet").write_bytes(b"half written")
    files = TokenFiles(spark, output_dir)

    id_lists = [[*ids, 0] for ids in reference_token_ids([text for _, text in rows])]
    starts = accumulate(map(len, id_lists), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, ids, start in zip(rows, id_lists, starts)
    ]
    flat_ids = [token_id for ids in id_lists for token_id in ids]
    assert files.shards.count() > 16
    assert to_multiset(files.documents()) == to_multiset(expected)
    assert to_multiset(files.tokens(250, 2500)) == to_multiset(
        list(enumerate(flat_ids))[250:2500]
    )
    assert to_multiset(files.counts([0, 262, 77])) == to_multiset(
        [(token_id, flat_ids.count(token_id)) for token_id in (0, 262, 77)]
    )
    locations = (
        (start + offset, key, offset)
        for key, start, size, _ in expected
        for offset in range(size)
    )
    assert to_multiset(files.occurrences(0)) == to_multiset(
        [loc for loc in locations if flat_ids[loc[0]] == 0]
    )


def test_accepts_empty_input_and_rejects_existing_or_incomplete_output(
    spark, documents, tmp_path
):
    assert (
        write_token_files(documents([]), tmp_path / "out", end_id=0)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(OutputError):
        write_token_files(documents([]), tmp_path / "out", end_id=0)
    with pytest.raises(InputError):
        TokenFiles(spark, tmp_path)


def test_token_file_report_matches_reference_offsets_and_checksums(spark, tiny_extract):
    rows = sorted(
        load_sample_rows(tiny_extract, "documents"), key=lambda row: row["doc_id"]
    )
    id_arrays = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids([row["text"] for row in rows])
    ]
    rows_with_offsets = zip(rows, id_arrays, accumulate(map(len, id_arrays), initial=0))
    assert to_multiset(token_file_report(spark, tiny_extract)) == to_multiset(
        [
            (row["doc_id"], start, len(ids), zlib.crc32(ids))
            for row, ids, start in rows_with_offsets
        ]
    )
