"""Tests for preserving the input order of records without an ID. Edge-case data is synthetic."""

import csv
import random
from dataclasses import replace
from pathlib import Path

import pytest

from rowgraft import (
    Csv,
    Enrichment,
    TableSource,
    enrich_in_order,
    read_csv,
    run_configured,
)
from rowgraft.errors import ConfigurationError, InputError, MissingKeyError, OutputError
from tests.comparing import session_settings
from tests.files import write_files
from tests.recording import recording

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "4000",
    "spark.sql.files.openCostInBytes": "1",
}
# Sorted by code point, which differs from URI order. The values determine how each file is read.
TEXTS_BY_FILE = {
    "a b.csv": ["same"],
    "a!.csv": ["two\nlines", 'a "quote"', " spaces ", "long\n" * 3],
    "a+.csv": [],
    "z/10.csv": ["plain", "with, comma"],
    "z/9.csv": ["cannot be cut \uffff\n"],
    "é.csv": ["Привет"],
}


def read_expected_records(output_dir: Path) -> list[list[str]]:
    """Read all records with `csv.reader` in filename order, checking each file's header."""
    records = []
    for path in sorted(output_dir.glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            header, *file_records = csv.reader(file)
        assert header == ["k", "text", "S.v"]
        records += file_records
    return records


@pytest.fixture
def enrichment(spark) -> Enrichment:
    squares = TableSource(
        "S", "k", spark.range(40).selectExpr("string(id) AS k", "id * id AS v")
    )
    return Enrichment(squares, on_missing="ignore")


@pytest.mark.usefixtures("any_size")
def test_preserves_input_order_across_read_strategies(spark, enrichment, tmp_path):
    rng, expected = random.Random(1), []
    for name, texts in TEXTS_BY_FILE.items():
        keys = rng.choices(
            ["0"] * 25 + ["", *map(str, range(50))], k=900 if texts else 0
        )
        rows = [{"k": key, "text": rng.choice(texts)} for key in keys]
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        with open(tmp_path / "in" / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, rng.sample(["k", "text"], 2), lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(rows)
        squares = (str(int(key) ** 2) if key and int(key) < 40 else "" for key in keys)
        expected += [
            [*row.values(), square] for row, square in zip(rows, squares, strict=True)
        ]

    with session_settings(spark, SMALL_PARTITION_CONF):
        numbered_df = read_csv(
            spark, tmp_path / "in", "k string, text string", row_number="row.no"
        )
    assert sorted(row[0] for row in numbered_df.collect()) == list(
        range(1, len(expected) + 1)
    )
    with recording(spark) as execution:
        enrich_in_order(enrichment, numbered_df, "row.no", tmp_path / "out", Csv())
    assert read_expected_records(tmp_path / "out") == expected
    assert len(list((tmp_path / "out").glob("*.csv"))) == 4
    assert not any(
        "rangepartitioning" in node["simpleString"] for node in execution.nodes()
    )


def test_configured_run_preserves_order_after_filtering(spark, tmp_path):
    write_files(tmp_path, {"in.csv": "k,text\n3,c\n1,gone\n2,b\n3,a\n"})
    config = {
        "dataset": {
            "path": str(tmp_path / "in.csv"),
            "format": "csv",
            "row_number": "n",
        },
        "sources": [
            {"kind": "sql", "name": "S", "keys": "k", "query": "SELECT '3' k, 9 v"}
        ],
        "where": "text <> 'gone'",
        "output": {"path": str(tmp_path / "out"), "format": "csv", "order_by": "n"},
    }
    run_configured(spark, config)
    assert read_expected_records(tmp_path / "out") == [
        ["3", "c", "9"],
        ["2", "b", ""],
        ["3", "a", "9"],
    ]


def test_writes_header_for_empty_input_and_rejects_invalid_usage(
    spark, table, enrichment, tmp_path
):
    path = write_files(tmp_path, {"in.csv": "k,text\n"}) / "in.csv"
    numbered_df = read_csv(spark, path, row_number="n")
    assert enrich_in_order(
        enrichment, numbered_df, "n", tmp_path / "out", Csv()
    ).isEmpty()
    assert read_csv(spark, tmp_path / "out").columns == ["k", "text", "S.v"]
    with pytest.raises(OutputError):
        enrich_in_order(enrichment, numbered_df, "n", tmp_path / "out")
    enrichment_without_row_number = replace(
        enrichment, transform=lambda df: df.drop("n")
    )
    with pytest.raises(InputError, match="transform"):
        enrich_in_order(
            enrichment_without_row_number, numbered_df, "n", tmp_path / "other"
        )
    with pytest.raises(MissingKeyError):
        enrich_in_order(
            enrichment, table("n int, k string", (None, "1")), "n", tmp_path / "other"
        )
    with pytest.raises(ConfigurationError, match="already"):
        read_csv(spark, path, row_number="K")
