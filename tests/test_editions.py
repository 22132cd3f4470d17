"""Tests for publishing new editions of source tables while a stream reads them."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowgraft import (
    AppendTable,
    Crosswalk,
    Editions,
    Enrichment,
    TableSource,
    enrich_live_stream,
    run_configured,
)
from rowgraft.cli import main
from rowgraft.errors import DuplicateKeyError, InputError, OutputError
from rowgraft.io.scratch import SHARED_FOLDER_SETTING
from tests.comparing import to_multiset
from tests.files import RAW_FILES, write_files
from tests.test_streaming import MicroBatchSource

SCORES_SCHEMA = "lsoa string, v int"


def describe(edition) -> Enrichment:
    areas = Crosswalk("areas", edition.open("own.areas"), ("pc", "lsoa"))
    scores = TableSource("S", "lsoa", edition.open("own.scores"))
    return Enrichment(scores, [areas], on_missing="ignore")


@pytest.fixture
def editions(spark, table, tmp_path) -> Editions:
    edition_store = Editions(spark, tmp_path / "editions")
    with edition_store.publishing() as draft:
        draft.save("own.areas", table("pc string, lsoa string", ("P1", "L1")), "pc")
        draft.save("own.scores", table(SCORES_SCHEMA, ("L1", 10)), "lsoa")
    return edition_store


@pytest.fixture
def publish(editions, table):
    def publish_scores(*rows: tuple, schema: str = SCORES_SCHEMA) -> None:
        with editions.publishing() as draft:
            draft.save("own.scores", table(schema, *rows), "lsoa")

    return publish_scores


@pytest.fixture
def inbox(spark, tmp_path) -> MicroBatchSource:
    return MicroBatchSource(spark, tmp_path, "n int, pc string")


@pytest.fixture
def job(spark, inbox, editions, tmp_path):
    sink = AppendTable(spark, tmp_path / "out")
    return lambda build_enrichment=describe: enrich_live_stream(
        inbox.stream, editions, build_enrichment, sink
    )


def test_publishes_editions_atomically(spark, editions, publish, tmp_path):
    with pytest.raises(
        InputError, match="own.promised"
    ), editions.publishing() as draft:
        draft.save("own.extra", spark.range(1))
        draft.expect(["own.promised"])
    assert editions.newest() == 1
    publish(("L1", 20))
    assert editions.open().expected() == ["own.areas", "own.scores"]
    assert [
        editions.open(version).read("own.scores").first().v for version in (1, 2)
    ] == [10, 20]
    assert (
        len(
            {
                tuple(editions.open(version).read("own.areas").inputFiles())
                for version in (1, 2)
            }
        )
        == 1
    )
    with pytest.raises(OutputError):
        editions.open().save("own.late", spark.range(1))
    with pytest.raises(InputError, match="No edition"):
        Editions(spark, tmp_path / "none").open()


def test_new_batches_use_latest_edition_and_retries_use_original(inbox, job, publish):
    def fail_batch(df):
        raise RuntimeError("stopped by the test")

    stream_job = job()
    inbox.deliver(stream_job, (1, "P1"))
    publish(("L1", 20))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        inbox.deliver(
            job(lambda edition: replace(describe(edition), transform=fail_batch)),
            (2, "P1"),
        )
    publish(("L1", 30))
    stream_job.run(inbox.checkpoint)
    inbox.deliver_and_crash(stream_job, (3, "P1"), (4, None))
    publish(("L1", 40))
    job().run(inbox.checkpoint)
    assert to_multiset(
        stream_job.read().select("n", "`S.v`", "edition")
    ) == to_multiset([(1, 10, 1), (2, 20, 2), (3, 30, 3), (4, None, 3)])


def test_invalid_edition_fails_job_until_replaced(spark, inbox, job, publish):
    stream_job = job()
    inbox.deliver(stream_job, (1, "P1"))
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    tables_per_edition = len(list(shared_dir.iterdir()))
    publish(("L1", "high"), schema="lsoa string, v string")
    with pytest.raises(InputError, match="edition 2.*'S'.*string.*int"):
        inbox.deliver(stream_job, (2, "P1"))
    publish(("L1", 1), ("L1", 2))
    with pytest.raises(DuplicateKeyError, match="'S'.*L1"):
        stream_job.run(inbox.checkpoint)
    publish(("L1", 40))
    stream_job.run(inbox.checkpoint)
    assert to_multiset(
        stream_job.read().select("n", "`S.v`", "edition")
    ) == to_multiset([(1, 10, 1), (2, 40, 4)])
    assert len(list(shared_dir.iterdir())) == tables_per_edition


def test_configured_runs_read_editions_published_by_cli(spark, tmp_path):
    downloads_dir = write_files(
        tmp_path / "in", {**RAW_FILES, "records/1.csv": "pc\nQ10AA\n"}
    )
    path_args = [
        "--downloads",
        str(downloads_dir),
        "--editions",
        str(tmp_path / "editions"),
    ]
    assert [
        main(["publish", job, *path_args]) for job in ("area_lookup", "deprivation")
    ] == [0, 0]
    input_config = {
        "path": str(downloads_dir / "records"),
        "format": "csv",
        "schema": "pc string",
    }
    source_config = {
        "kind": "stored",
        "name": "S",
        "keys": "lsoa",
        "columns": ["IOMDIS"],
    }
    config = {
        "editions": path_args[-1],
        "crosswalks": [{"kind": "areas"}],
        "sources": [{**source_config, "table": "public.indexmultipledeprivation"}],
    }
    output_config = {
        "path": str(tmp_path / "out"),
        "checkpoint": str(tmp_path / "checkpoint"),
    }
    batch_df = run_configured(spark, {**config, "dataset": input_config})
    streamed_df = run_configured(
        spark, {**config, "stream": input_config, "output": output_config}
    )
    assert to_multiset(batch_df) == to_multiset([("Q10AA", "L1", 12.5)])
    assert to_multiset(streamed_df) == to_multiset([("Q10AA", "L1", 12.5, 2)])
