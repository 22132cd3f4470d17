"""Tests for backtracking encoding and for decoding, checked against the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rowgraft.errors import ConfigurationError
from rowgraft.llm.piece_model import SentencePieceModel
from rowgraft.llm.queries import piece_report
from rowgraft.llm.sentence_pieces import DEFAULT_MODEL, decode_ids, encode_texts
from tests.comparing import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sha256_hex,
    random_text,
    load_sample_rows,
    vocabulary_path,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(vocabulary_path(DEFAULT_MODEL)))


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel(vocabulary_path(DEFAULT_MODEL).read_bytes())


def test_encode_matches_sentencepiece_on_concatenated_pieces(model, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(len(model))
    ]
    texts = pieces + ["".join(rng.choices(pieces, k=5)) for _ in range(4000)]
    for alphabet in ("ab ", "  ▁\n-", "=-*#", "the", "世界的🙂\0\U0010ffff"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(300)
        ]
    texts += [f"a{char * length}the" for char in " .-" for length in range(70)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_decode_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(2)
    edge_case_ids = [
        0,
        1,
        2,
        35,
        259,
        272,
        28705,
        *(3 + byte for byte in "é世🙂▁".encode()),
    ]
    for _ in range(5000):
        ids = rng.choices(rng.choice([edge_case_ids, range(400)]), k=rng.randint(0, 7))
        assert model.decode(ids) == library.decode(ids), ids


def test_edge_case_rows_round_trip(documents, library):
    text_without_spaces = random_text(random.Random(3), 20_000).replace(" ", "")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text_without_spaces]),
        (None, "again"),
        (None, "again"),
    ]
    decoded_df = decode_ids(encode_texts(documents(rows))).select(
        "doc_id", "token_ids", "decoded", "id"
    )
    encoded = [(key, library.encode(text or "")) for key, text in rows]
    assert to_multiset(decoded_df) == to_multiset(
        [(key, ids, library.decode(ids), "extra") for key, ids in encoded]
    )
    assert encode_texts(documents([])).collect() == []
    assert to_multiset(
        encode_texts(documents([(1, None)]), decode=True).select("decoded")
    ) == to_multiset([("",)])


def test_out_of_vocabulary_ids_decode_to_null(table):
    ids_df = table(
        "token_ids array<int>", (None,), ([272, None],), ([32_000],), ([-1],), ([272],)
    )
    assert [row.decoded for row in decode_ids(ids_df).collect()] == [
        "",
        None,
        None,
        None,
        "the",
    ]


def test_rejects_non_bpe_model():
    # Append synthetic trainer settings that declare the unigram model type.
    unigram = vocabulary_path(DEFAULT_MODEL).read_bytes() + b"\x12\x02\x18\x01"
    with pytest.raises(ConfigurationError, match="not of the merge type"):
        SentencePieceModel(unigram)


def test_piece_report_matches_reference_counts_and_hashes(spark, tiny_extract, library):
    rows = load_sample_rows(tiny_extract, "documents")
    encoded = {row["doc_id"]: library.encode(row["text"]) for row in rows}
    assert to_multiset(piece_report(spark, tiny_extract)) == to_multiset(
        [
            (
                key,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(library.decode(ids)),
            )
            for key, ids in encoded.items()
        ]
    )
