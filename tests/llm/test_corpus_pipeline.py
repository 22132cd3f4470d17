"""Tests for the corpus pipeline, using a sample with injected synthetic documents."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from rowgraft.io.scratch import materialize
from rowgraft.llm.queries import read_corpus_table
from tests.llm.corpora import sha256_hex, random_text, load_sample_rows, split_words


def write_corpus(output_dir, sample_dir: str, rows: list[dict]) -> str:
    schema = pq.read_schema(f"{sample_dir}/documents.parquet").append(
        pa.field("kept", pa.string())
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_applies_its_transformation(spark, small_extract, tmp_path):
    rows, rng = load_sample_rows(small_extract, "documents"), random.Random(1)
    quality_ids = {
        row["doc_id"]
        for row in load_sample_rows(small_extract, "labels")
        if row["quality"]
    }
    words = [
        word
        for row in rows
        if row["doc_id"] in quality_ids
        for word in row["text"].split(" ")
    ]
    text_a, text_b, text_c = (" ".join(rng.choices(words, k=300)) for _ in range(3))
    injected_docs = [
        (9000, text_a),
        (9000, text_a),
        (9001, text_a),
        (9002, f"{text_a} and more"),
        (9003, f'{text_b} password = "made-up-42"'),
        (9004, text_c.replace(" ", "$$$ ")),
        (9005, None),
        (9006, ""),
    ]
    rows += [
        {"doc_id": doc_id, "text": text, "source": "added"}
        for doc_id, text in injected_docs
    ]
    corpus_dir = write_corpus(
        tmp_path, small_extract, [*rows, {"doc_id": 9007, "text": text_c}]
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    results = []
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        results.append(docs_df.toArrow().to_pylist())
    *doc_results, encoded = results
    assert all(tuple(result[0]) == DOCUMENT_COLUMNS for result in doc_results)
    injected_ids = [
        sorted(row["doc_id"] for row in result if row["doc_id"] >= 9000)
        for result in doc_results
    ]
    assert injected_ids[:2] == [
        [9000, 9000, 9001, 9002, 9003, 9007],
        [9000, 9003, 9007],
    ]

    _, deduplicated, redacted, mixed = doc_results
    texts = {row["doc_id"]: row["text"] for row in redacted}
    assert len(texts) == len(deduplicated) and texts[9003].endswith(
        ' password = "[SECRET]"'
    )
    assert all(
        row["n_chars"] == len(row["text"])
        for row in redacted
        if "[SECRET]" in row["text"]
    )
    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in result)
        for result in (redacted, mixed)
    )
    assert 1.45 < words_after / words_before < 1.55
    assert Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in encoded
    ) == Counter((row["doc_id"], sha256_hex(texts[row["doc_id"]])) for row in mixed)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, -3, -3, -4]),
        ("jaccard_join", [None, -1, -2, -3, -4]),
        ("secret_scans", [None, -1, -2, -3, -3, -4]),
        ("source_mixing", [None, -3, -3, -4]),
        ("sentence_pieces", [None, -1, -2, -3, -3, -4]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, cluttered, tiny_extract, name, kept):
    text, long_text = (
        random_text(random.Random(length), length) for length in (40, 50_000)
    )
    rows = [(None, text), (-1, None), (-2, ""), (-3, text), (-3, text), (-4, long_text)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    df = cluttered(schema, [(*row, None, None, None) for row in rows])
    id_counts = Counter(
        dict(STAGES)[name](spark, df, tiny_extract).toArrow()["doc_id"].to_pylist()
    )
    assert (
        Counter(kept)
        <= id_counts
        <= Counter(kept * (2 if name == "source_mixing" else 1))
    )


def test_empty_corpus_returns_no_rows(spark, tiny_extract, tmp_path):
    result_df = run(spark, write_corpus(tmp_path, tiny_extract, []))
    assert "token_ids" in result_df.columns and result_df.collect() == []
