"""Tests that streaming results match a batch run regardless of micro-batch boundaries and restarts."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowgraft import (
    AppendTable,
    Crosswalk,
    Csv,
    Enrichment,
    Events,
    FunctionSource,
    TableSource,
    TimeWindow,
    VisitSource,
    enrich_stream,
    read_file_stream,
)
from rowgraft.errors import DuplicateKeyError, OutputError
from rowgraft.functions.aggregates import count, maximum, mean
from rowgraft.io.formats import PARQUET
from rowgraft.io.scratch import SHARED_FOLDER_SETTING
from rowgraft.io.tables import create_literal_table, save_output
from rowgraft.streaming.enrich import KeyValidator
from rowgraft.streaming.job import StreamJob
from rowgraft.streaming.summaries import LatestVisits, RunningSummary
from tests.comparing import to_multiset
from tests.files import write_files


class MicroBatchSource:
    """A file-backed test stream that receives one micro-batch per call to `deliver`."""

    def __init__(self, spark, base_dir: Path, schema: str):
        self._files = base_dir / "inbox"
        self._files.mkdir()
        self.checkpoint = base_dir / "checkpoint"
        self.stream = read_file_stream(spark, self._files, schema)

    def deliver(self, job: StreamJob, *rows: tuple, **options) -> None:
        """Append rows to the source and run the job until it has processed them."""
        batch_df = create_literal_table(
            self.stream.sparkSession, rows, self.stream.schema
        )
        batch_df.write.mode("append").parquet(str(self._files))
        job.run(self.checkpoint, **options)

    def deliver_and_crash(self, job: StreamJob, *rows: tuple) -> None:
        """Deliver rows, then fail the job after it writes but before Spark commits the batch."""

        def write_then_fail(batch_df, batch_id: int) -> None:
            job.handle(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            self.deliver(replace(job, handle=write_then_fail), *rows)


@pytest.fixture
def areas(table):
    lookup = table("pc string, lsoa string", ("P1", "L1"), ("P2", "L2"), ("P9", "L9"))
    return Crosswalk("areas", lookup, ("pc", "lsoa"))


@pytest.fixture
def enrichment(table, areas):
    scores = table("lsoa string, v int", ("L1", 5), ("L9", 1), ("L9", 2))
    return Enrichment(TableSource("S", "lsoa", scores), [areas], on_missing="report")


@pytest.mark.parametrize("file_format", [PARQUET, Csv()], ids=repr)
def test_records_are_written_exactly_once_across_restarts(
    spark, enrichment, tmp_path, file_format
):
    input_source = MicroBatchSource(spark, tmp_path, "note string, pc string")

    def make_job() -> StreamJob:
        sink = AppendTable(spark, tmp_path / "out", file_format)
        return enrich_stream(input_source.stream, enrichment, sink)

    input_source.deliver(make_job(), ("no usable key", None))
    input_source.deliver_and_crash(make_job(), (' two\n"lines" ', "P1"), ("note", "P2"))
    restarted_job = make_job()
    restarted_job.run(input_source.checkpoint)
    assert restarted_job.read().columns == ["note", "pc", "lsoa", "S.v"]
    assert to_multiset(restarted_job.read()) == to_multiset(
        [
            ("no usable key", None, None, None),
            (' two\n"lines" ', "P1", "L1", 5),
            ("note", "P2", "L2", None),
        ]
    )


def test_duplicate_lookup_key_fails_stream_only_when_referenced(
    spark, enrichment, tmp_path
):
    input_source = MicroBatchSource(spark, tmp_path, "pc string")
    job = enrich_stream(
        input_source.stream, enrichment, AppendTable(spark, tmp_path / "out")
    )
    input_source.deliver(job, ("P1",))
    with pytest.raises(DuplicateKeyError, match="'S'.*L9"):
        input_source.deliver(job, ("P9",))
    assert job.read().count() == 1


def test_new_stream_rejects_existing_output_unless_overwriting(
    spark, enrichment, tmp_path
):
    input_source = MicroBatchSource(spark, tmp_path, "pc string")
    AppendTable(spark, tmp_path / "out").append(spark.range(3), 0)
    job = enrich_stream(
        input_source.stream, enrichment, AppendTable(spark, tmp_path / "out")
    )
    with pytest.raises(OutputError, match="already exists"):
        input_source.deliver(job, ("P1",))
    job.run(input_source.checkpoint, overwrite=True)
    assert to_multiset(job.read()) == to_multiset([("P1", "L1", 5)])


def test_csv_header_mismatch_fails_stream(spark, enrichment, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {"1.csv": "id,pc\na,P1\n"})
    stream = read_file_stream(
        spark, input_dir, "id string, pc string", Csv(), files_per_batch=1
    )
    job = enrich_stream(stream, enrichment, AppendTable(spark, tmp_path / "out"))
    job.run(tmp_path / "checkpoint")
    write_files(input_dir, {"2.csv": "pc,id\nP1,b\n"})
    with pytest.raises(StreamingQueryException):
        job.run(tmp_path / "checkpoint")
    assert to_multiset(job.read()) == to_multiset([("a", "P1", "L1", 5)])


def test_sources_are_read_once_and_batches_leave_no_scratch_tables(
    spark, table, tmp_path
):
    day = date(2020, 1, 1)
    events_df = save_output(table("id int, day date", (1, day)), tmp_path / "dated")
    sources = [
        TableSource("plain", "id", events_df),
        VisitSource(
            "visit",
            Events(events_df, "id", "day"),
            TimeWindow("before", ref_date="until"),
        ),
        FunctionSource(
            "own", "id", lambda keys: keys.selectExpr("id", "-id AS negated")
        ),
    ]
    input_source = MicroBatchSource(spark, tmp_path, "id int, until date")
    job = enrich_stream(
        input_source.stream, Enrichment(sources), AppendTable(spark, tmp_path / "out")
    )
    input_source.deliver(job, (1, day))
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_after_first_batch = set(shared_dir.iterdir())
    (tmp_path / "dated").rename(tmp_path / "out of reach")
    input_source.deliver(job, (1, date(2020, 1, 2)))
    assert set(shared_dir.iterdir()) == paths_after_first_batch
    assert to_multiset(job.read().drop("id", "until")) == to_multiset(
        [(day, None, None, -1), (day, day, 1, -1)]
    )


def test_key_validator_routes_and_counts_each_record_exactly_once(
    spark, areas, tmp_path
):
    input_source = MicroBatchSource(spark, tmp_path, "site string, pc string")
    validator = KeyValidator(tmp_path / "gate", areas, "pc", "lsoa", count_by="site")
    input_source.deliver_and_crash(
        validator.job(input_source.stream), ("A", "P1"), ("A", None), (None, "")
    )
    input_source.deliver(validator.job(input_source.stream), ("A", "ZZ"))
    assert to_multiset(validator.passed.read()) == to_multiset([("A", "P1", "L1")])
    assert to_multiset(
        validator.quarantine.read().select("pc", "missing_keys")
    ) == to_multiset([(None, ["pc", "lsoa"]), ("", ["lsoa"]), ("ZZ", ["lsoa"])])
    assert validator.counts.read().columns == [
        "site",
        "records",
        "null_pc",
        "unplaced",
        "passed",
    ]
    assert to_multiset(validator.counts.read()) == to_multiset(
        [("A", 3, 1, 1, 1), (None, 1, 0, 1, 0)]
    )


def test_running_summary_weights_by_row_not_by_batch(spark, tmp_path):
    input_source = MicroBatchSource(spark, tmp_path, "k string, v int")
    aggregates = {"rows": count(), "mean": mean("v"), "most": maximum("v")}
    summary = RunningSummary(spark, tmp_path / "out", "k", aggregates)
    input_source.deliver(
        summary.job(input_source.stream), ("a", 1), ("a", 2), (None, None)
    )
    input_source.deliver_and_crash(
        summary.job(input_source.stream), ("a", 9), ("a", None)
    )
    input_source.deliver(summary.job(input_source.stream), (None, None))
    assert to_multiset(summary.read()) == to_multiset(
        [("a", 4, 4, 9), (None, 2, None, None)]
    )


def test_running_summary_resolves_reordered_aggregates_by_name(spark, table, tmp_path):
    df = table("k string, v int", ("a", 10))
    RunningSummary(spark, tmp_path, "k", {"rows": count(), "v.most": maximum("v")}).add(
        df, 0
    )
    reordered = RunningSummary(
        spark, tmp_path, "k", {"v.most": maximum("v"), "rows": count()}
    )
    reordered.add(df, 1)
    assert reordered.read().first().asDict() == {"k": "a", "v.most": 10, "rows": 2}


def test_late_rows_are_merged_only_if_they_belong_to_latest_visit(
    spark, table, tmp_path
):
    old_date = date(2020, 1, 1)
    new_date = date(2020, 2, 1)
    input_source = MicroBatchSource(spark, tmp_path, "id int, day date, v double")
    latest_visits = LatestVisits(spark, tmp_path / "out", "id", "day", ["v"])
    job = latest_visits.job(input_source.stream)
    input_source.deliver(
        job,
        (1, new_date, 10.0),
        (1, new_date, 10.0),
        (2, old_date, 1.0),
        (None, new_date, 1.0),
    )
    input_source.deliver(
        job,
        (1, old_date, 99.0),
        (1, new_date, 40.0),
        (2, new_date, None),
        (3, None, 1.0),
    )
    assert to_multiset(latest_visits.read()) == to_multiset(
        [(1, new_date, 3, 20), (2, new_date, 1, None)]
    )
    enriched_df = Enrichment(latest_visits.source("latest")).apply(
        table("id int", (1,))
    )
    assert to_multiset(enriched_df) == to_multiset([(1, new_date, 3, 20)])


def test_latest_visits_accepts_string_typed_measures(spark, table, tmp_path):
    day = date(2020, 1, 1)
    latest_visits = LatestVisits(spark, tmp_path, "id", "day", ["v"])
    latest_visits.add(
        table("id int, day date, v string", (1, day, "81 kg"), (1, day, " 80 ")), 0
    )
    assert to_multiset(latest_visits.read()) == to_multiset([(1, day, 2, 80)])
