"""Tests for reading irregular CSV files. All malformed and edge-case data is synthetic."""

import csv
import gzip
import random
from datetime import date, datetime

import pytest

from rowgraft import Csv, read_csv
from rowgraft.errors import InputError
from rowgraft.io import csv_files, file_manifest
from rowgraft.io.csv_files import (
    count_records,
    find_csv_files,
    read_csv_with_preamble,
    union_csv_files,
)
from rowgraft.io.location import Location
from rowgraft.io.tables import save_output
from tests.comparing import to_multiset, get_physical_plan, session_settings
from tests.files import write_files
from tests.recording import recording
from tests.untidy import EDGE_CASE_STRINGS

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "500",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.mark.parametrize(
    "dialect", [Csv(), Csv(";"), Csv("|"), Csv("\t"), Csv(encoding="utf-16")], ids=repr
)
def test_round_trip_preserves_values(spark, table, tmp_path, dialect):
    schema = "text string, n bigint, x double, flag boolean, day date, at timestamp_ntz, end string"
    typed_values = (
        2**62,
        1e-300,
        True,
        date(1500, 2, 28),
        datetime(2020, 3, 29, 1, 30, 0, 123456),
    )
    rows = [(text, *typed_values, text) for text in EDGE_CASE_STRINGS]
    input_df = table(schema, *rows, ("", 1, *[None] * 4, ""))
    saved_df = save_output(input_df, tmp_path / "rows", dialect)
    assert to_multiset(saved_df) == to_multiset([*rows, (None, 1, *[None] * 5)])
    assert to_multiset(
        read_csv(spark, tmp_path / "rows", schema, dialect)
    ) == to_multiset(saved_df)


def test_unions_files_by_column_name(spark, tmp_path):
    files = {
        "plain.csv": "a,b,c\n007,2,3\n007,2,3\n",
        "deep/er [2]/re versed%20.csv": 'c,b,a\r\n"x, y",5,4\r\n',
        "marked.csv": "\ufeffb,a,,\n8,7,,\n",
        "blank first line.csv": '\na,c\n9,"two\nlines"\n',
        "only a header.csv": "c,a",
    }
    unioned_df = read_csv(
        spark, write_files(tmp_path, files), "a string, b int, c string"
    )
    assert to_multiset(unioned_df) == to_multiset(
        [("007", 2, "3")] * 2
        + [("4", 5, "x, y"), ("7", 8, None), ("9", None, "two\nlines")]
    )


def test_reads_header_with_newline_and_accents(spark, tmp_path):
    write_files(tmp_path, {"f.csv": '"two\nlines",café\n1,é\n'.encode("latin-1")})
    df = read_csv(spark, tmp_path / "f.csv", dialect=Csv(encoding="latin1"))
    assert (df.columns, to_multiset(df)) == (
        ["two\nlines", "café"],
        to_multiset([("1", "é")]),
    )


def test_column_missing_from_all_files_raises_unless_allowed(spark, tmp_path):
    write_files(tmp_path, {"f.csv": "a\n1\n"})
    with pytest.raises(InputError, match=r"\['b', 'c'\]"):
        read_csv(spark, tmp_path, "a int, b int, c int")
    assert to_multiset(
        read_csv(spark, tmp_path, "b int, a int", allow_absent=True)
    ) == to_multiset([(None, 1)])


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({}, "does not exist"),
        ({"in/_SUCCESS": ""}, "no files"),
        ({"in/f.csv": ""}, "no header"),
        ({"in/f.csv": "a,A\n1,2\n"}, "more than once"),
    ],
)
def test_rejects_invalid_inputs(spark, tmp_path, files, complaint):
    with pytest.raises(InputError, match=complaint):
        read_csv(spark, write_files(tmp_path, files) / "in")


def test_read_fails_on_type_mismatch(spark, tmp_path):
    df = read_csv(spark, write_files(tmp_path, {"f.csv": "a\nmany\n"}), "a int")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        df.collect()


def test_splits_large_file_across_partitions(spark, tmp_path):
    write_files(
        tmp_path, {"f.csv": "n,text\n" + "".join(f'{n},"a, b"\n' for n in range(400))}
    )
    with session_settings(spark, SMALL_PARTITION_CONF):
        df = read_csv(spark, tmp_path, "n int")
        assert df.rdd.getNumPartitions() > 5
        assert to_multiset(df) == to_multiset([(n,) for n in range(400)])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_splitting_large_multiline_files_preserves_records(spark, tmp_path, ending):
    texts = [
        *EDGE_CASE_STRINGS,
        "longer than a split\n" * 60,
        '1,"looks like a record"\n2,""',
    ]
    for name in "ab":
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(
                file, delimiter="|", lineterminator=ending, quoting=csv.QUOTE_ALL
            )
            writer.writerows(
                [("n", "x", "y"), *zip(range(99), texts * 3, texts[::-1] * 3)]
            )
    schema = "n int, x string, y string"
    dialect = Csv("|")
    unsplit_rows = to_multiset(read_csv(spark, tmp_path, schema, dialect))
    assert unsplit_rows.total() == 6 * len(texts)
    with session_settings(spark, SMALL_PARTITION_CONF):
        split_df = read_csv(spark, tmp_path, schema, dialect)
        assert "FileScan csv" not in get_physical_plan(split_df)
        assert to_multiset(split_df) == unsplit_rows
        counts_df = count_records(
            spark, find_csv_files(spark, tmp_path, dialect=dialect), dialect
        )
        assert to_multiset(counts_df.select("data_rows")) == to_multiset(
            [(3 * len(texts),)] * 2
        )


@pytest.mark.parametrize(
    ("record", "ending"),
    [
        ('{},5" pipe', "\n"),
        ('{},5"', "\n"),
        ('{},"a\rb"', "\r"),
        ('{},"\uffff\n"', "\n"),
    ],
)
def test_reads_all_records_from_large_unsplittable_file(
    spark, tmp_path, record, ending
):
    write_files(
        tmp_path, {"f.csv": ending.join(["n,text", *map(record.format, range(100))])}
    )
    unsplit_rows = to_multiset(read_csv(spark, tmp_path))
    with session_settings(spark, SMALL_PARTITION_CONF):
        assert to_multiset(read_csv(spark, tmp_path)) == unsplit_rows
    assert sorted(int(n) for n, _ in unsplit_rows.elements()) == list(range(100))


@pytest.mark.parametrize("columns", [1, 3])
def test_parsed_rows_are_independent_of_partition_size(
    spark, tmp_path, columns, caplog
):
    rng = random.Random(columns)
    values = [
        "",
        "   ",
        "\t",
        " x ",
        "x\ry",
        '""',
        '"a\r\nb"',
        '"a\nb"',
        '"\r\n\r\n"',
        '"q""\n,"',
    ]

    def generate_csv(
        header_ending: str, line_endings: list[str], *extra_values: str
    ) -> str:
        records = [
            ",".join(rng.choices([*values, *extra_values], k=columns))
            for _ in range(300)
        ]
        lines = (
            record + rng.choice(line_endings) * rng.choice([1, 1, 2])
            for record in records
        )
        return ",".join("abc"[:columns]) + header_ending + "".join(lines)

    files = {
        "unix.csv": generate_csv("\n", ["\n"], '5" by 3"'),
        "windows.csv": generate_csv("\r\n", ["\r\n"]).rstrip("\r\n"),
        "mixed.csv": generate_csv("\r\n", ["\r\n"], "bare\nfeed"),
        "unix header.csv": generate_csv("\n", ["\r\n"]).replace("\r\n\r\n", "\r\n"),
        "stray.csv": generate_csv("\n", ["\n"], '5" pipe'),
    }
    unsplit_rows = to_multiset(read_csv(spark, write_files(tmp_path, files)))
    with session_settings(spark, SMALL_PARTITION_CONF):
        assert to_multiset(read_csv(spark, tmp_path)) == unsplit_rows
    assert [name for name in files if f"/{name}" in caplog.text] == [
        "mixed.csv",
        "stray.csv",
    ]


def test_skips_prescan_when_multiline_is_disabled(spark, tmp_path):
    files = {
        "a.csv": "\ufeffx,y\r\n1,2\r\n",
        "b.csv.gz": gzip.compress(b'y,x\n"4,",3\n'),
    }
    with recording(spark) as execution:
        df = read_csv(spark, write_files(tmp_path, files), dialect=Csv(multiline=False))
    assert execution.plans == {}
    assert (df.columns, to_multiset(df)) == (
        ["x", "y"],
        to_multiset([("1", "2"), ("3", "4,")]),
    )


@pytest.mark.parametrize(
    ("multiline", "peeks"), [(None, True), (False, True), (False, False)]
)
def test_collects_only_distinct_file_layouts_to_driver(
    spark, tmp_path, monkeypatch, multiline, peeks
):
    long_name = "".join(random.Random(1).choices("abcdefgh", k=30_000))
    files = {
        f"a+b [{n % 3}]/é {n}%.csv": f"n,{long_name}\r\n{n},\r\n" for n in range(200)
    }
    files |= {"z.csv.gz": gzip.compress(b"other,n\nx,200\n"), "y.csv": "\ufeffn\r201"}
    input_dir = write_files(tmp_path, files)
    dialect = Csv(multiline=multiline)
    monkeypatch.setattr(csv_files, "_BITMAP_BITS", 128)
    monkeypatch.delattr(Location, "first_line")
    if not peeks:
        monkeypatch.setattr(file_manifest, "_arrow_uri", lambda uri: "unknown" + uri)
    with recording(spark) as execution:
        uris_by_layout = find_csv_files(spark, input_dir, dialect=dialect)
    assert {layout.header: len(uris) for layout, uris in uris_by_layout.items()} == {
        ("n", long_name): 200,
        ("n",): 1,
        ("other", "n"): 1,
    }
    assert execution.bytes_to_driver < 20 * len(long_name)
    scans = [node for node in execution.nodes() if "FileScan" in node["simpleString"]]
    assert bool(scans) == (multiline is None or not peeks)
    assert to_multiset(
        union_csv_files(spark, uris_by_layout).select("n")
    ) == to_multiset([(str(n),) for n in range(202)])
    with pytest.raises(InputError, match="empty.csv has no header"):
        find_csv_files(
            spark, write_files(input_dir, {"empty.csv": ""}), dialect=dialect
        )


def test_counts_multiline_record_once(spark, tmp_path):
    files = {
        "a.csv": 'x,y\n1,"a\n\nb"\n,\n',
        "b.csv": "x,y\n1,2\n\n1,2\n3,4",
        "c.csv": "x,y\n",
    }
    counts_df = count_records(
        spark, find_csv_files(spark, write_files(tmp_path, files))
    )
    assert [row.data_rows for row in counts_df.orderBy("uri").collect()] == [2, 3, 0]


@pytest.mark.parametrize("name", ["Café", '"Café\nnoir"'])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_skips_preamble_lines_regardless_of_content(spark, tmp_path, name, ending):
    lines = ["", '"an open quote, £', "code,name", "", "code,name,,"]
    lines += [f"{n},{name},," for n in range(200)]
    write_files(tmp_path, {"f.csv": ending.join([*lines, ""]).encode("latin-1")})
    with session_settings(spark, SMALL_PARTITION_CONF):
        df = read_csv_with_preamble(
            spark, tmp_path / "f.csv", 4, Csv(encoding="latin-1")
        )
        assert df.columns == ["code", "name"]
        assert to_multiset(df) == to_multiset(
            [(str(n), name.strip('"')) for n in range(200)]
        )


def test_rejects_preamble_only_file(spark, tmp_path):
    write_files(tmp_path, {"f.csv": "title\nsubtitle\n"})
    with pytest.raises(InputError, match="no header"):
        read_csv_with_preamble(spark, tmp_path / "f.csv", 2)


def test_file_with_preamble_parses_correctly_or_raises(spark, tmp_path):
    files = {
        "stray.csv": 'title\ncode,name,n\nA,5" pipe,1\n',
        "unclear.csv": 'title\ncode,name,n\nA,"two\nlines",1\nB,5" pipe,2\n',
        "shifted.csv": "title\ncode,name,n\nA,Bristol, City of,1\n",
    }
    write_files(tmp_path, files)
    assert to_multiset(
        read_csv_with_preamble(spark, tmp_path / "stray.csv", 1)
    ) == to_multiset([("A", '5" pipe', "1")])
    with pytest.raises(InputError, match="unclear"):
        read_csv_with_preamble(spark, tmp_path / "unclear.csv", 1)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv_with_preamble(spark, tmp_path / "shifted.csv", 1).select("n").collect()


def test_splits_only_straggler_among_many_large_files(spark, tmp_path):
    num_files = max(
        csv_files.MAX_DRIVER_READ_FILES, 2 * spark.sparkContext.defaultParallelism
    )
    csv_body = "".join(f'{n},"two\nlines"\n' for n in range(60))
    files = {f"{n}.csv": f"n,note\n{csv_body}" for n in range(num_files)}
    write_files(
        tmp_path, files | {"outsized.csv": f"n,note\n{csv_body * 2 * num_files}"}
    )
    with session_settings(spark, SMALL_PARTITION_CONF):
        uris_by_layout = find_csv_files(spark, tmp_path)
    split_uris = [
        uri
        for layout, uris in uris_by_layout.items()
        if layout.needs_cutting
        for uri in uris
    ]
    expected_split_files = (
        ["outsized.csv"] if spark.sparkContext.defaultParallelism > 1 else []
    )
    assert [uri.rpartition("/")[2] for uri in split_uris] == expected_split_files
    expected = [(str(n), "two\nlines") for n in range(60)] * 3 * num_files
    assert to_multiset(union_csv_files(spark, uris_by_layout)) == to_multiset(expected)
