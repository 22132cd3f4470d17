"""Tests for config-driven runs and the CLI."""

import json
from datetime import date

import pytest

from rowgraft import run_configured
from rowgraft.cli import get_extract_jobs, main
from rowgraft.errors import ConfigurationError
from tests.comparing import to_multiset
from tests.files import RAW_FILES, write_files

CONTENT_BY_FILE = {
    "records/1.csv": "id;seen\n1;2020-01-10\n2;2020-01-10\n",
    "records/2.csv": "id;seen\n3;2020-01-10\n",
    "homes.csv": "id,area\n1,A\n2,B\n",
    "scores.csv": "area,score,unwanted\nA,0.5,x\n",
    "readings.csv": "id,day,v\n1,2020-01-01,4\n1,2020-01-05,8\n1,2020-01-20,9\n",
}
RECORDS_SCHEMA = "id int, seen date"


@pytest.fixture
def csv(tmp_path):
    """Write the sample CSV files and return a factory for their reader configs."""
    write_files(tmp_path, CONTENT_BY_FILE)
    return lambda name, schema, **options: {
        "path": str(tmp_path / name),
        "format": "csv",
        "schema": schema,
        **options,
    }


@pytest.fixture
def config(csv):
    homes_config = csv("homes.csv", "id int, area string")
    scores_config = csv("scores.csv", None)
    return {
        "crosswalks": [
            {
                "kind": "table",
                "name": "homes",
                "rows": homes_config,
                "levels": ["id", "area"],
            }
        ],
        "sources": [
            {
                "kind": "table",
                "name": "S",
                "keys": "area",
                "rows": scores_config,
                "columns": ["score"],
            }
        ],
        "on_missing": "report",
    }


def test_previews_catalog_table(spark, config):
    spark.range(5).createOrReplaceTempView("previewed")
    config |= {
        "dataset": {"table": "previewed"},
        "preview": {"rows": 2, "order_by": "id"},
    }
    assert to_multiset(run_configured(spark, config)) == to_multiset(
        [(0, None, None), (1, "A", "0.5")]
    )


def test_stream_resumes_from_checkpoint(spark, csv, config, tmp_path):
    config["stream"] = csv("records", RECORDS_SCHEMA, separator=";", files_per_batch=1)
    config["output"] = {
        "path": str(tmp_path / "out"),
        "checkpoint": str(tmp_path / "progress"),
    }
    assert run_configured(spark, config).count() == 3
    write_files(tmp_path, {"records/3.csv": "id;seen\n1;\n"})
    scores_df = run_configured(spark, config).select("id", "`S.score`")
    assert to_multiset(scores_df) == to_multiset(
        [(1, "0.5"), (2, None), (3, None), (1, "0.5")]
    )


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"dataset": None}, "either a dataset or a stream"),
        ({"dataset": None, "stream": {}}, "needs an output"),
        ({"dataset": {}}, "either a path or a table"),
        ({"dataset": {"path": "records", "format": "xml"}}, "Unknown format"),
        ({"on_mising": "report"}, "on_mising"),
        ({"sources": [{"kind": "weather"}]}, "Unknown source kind"),
        ({"sources": [{"kind": "income"}]}, "store or an extract"),
        (
            {"sources": [{"kind": "visit", "name": "V", "events": "none"}]},
            "Unknown event table",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(spark, config, changes, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        run_configured(
            spark, {**config, "crosswalks": [], "dataset": {"table": "t"}, **changes}
        )


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_load_compile_and_enrich_end_to_end(self, tmp_path, capsys):
        downloads_dir = write_files(tmp_path / "downloads", RAW_FILES)
        store_path = str(tmp_path / "store")
        load_args = [
            "load",
            "income",
            str(downloads_dir / "income"),
            "--store",
            store_path,
        ]
        assert main(load_args) == 0
        assert main(load_args) == 1
        assert "already exist" in capsys.readouterr().err
        assert (
            main(
                [
                    "compile",
                    "all",
                    "--downloads",
                    str(downloads_dir),
                    "--store",
                    store_path,
                ]
            )
            == 0
        )
        assert "crimes_stopsearch" in capsys.readouterr().out

        run_config = {
            "dataset": {"path": str(tmp_path / "records.csv"), "format": "csv"},
            "store": store_path,
            "crosswalks": [{"kind": "areas"}],
            "sources": [
                {"kind": "deprivation", "mode": "only_scores", "prefix": False}
            ],
            "output": {"path": str(tmp_path / "out"), "format": "csv"},
        }
        write_files(
            tmp_path, {"run.json": json.dumps(run_config), "records.csv": "pc\nQ10AA\n"}
        )
        assert main(["enrich", str(tmp_path / "run.json")]) == 0
        (output_file,) = (tmp_path / "out").glob("*.csv")
        assert output_file.read_text() == "pc,lsoa,imd\nQ10AA,L1,12.5\n"

    def test_refreshes_totals(self, tmp_path, capsys):
        crime_dir = write_files(tmp_path, RAW_FILES) / "crime"
        assert (
            main(
                [
                    "refresh",
                    "outcomes",
                    str(crime_dir),
                    "--totals",
                    str(tmp_path / "totals"),
                ]
            )
            == 0
        )
        assert "1 new files" in capsys.readouterr().out

    def test_lists_all_jobs_with_descriptions(self, capsys):
        assert main(["jobs"]) == 0
        descriptions = dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        )
        assert list(descriptions) == list(get_extract_jobs())
        assert all(description.endswith(".") for description in descriptions.values())

    def test_job_writes_tables_alongside_result(self, tiny_extract, tmp_path):
        run_args = [
            "run",
            "enrich_strict",
            tiny_extract,
            "--output",
            str(tmp_path / "out"),
        ]
        assert main(run_args) == 0
        output_names = {path.name for path in (tmp_path / "out").iterdir()}
        assert output_names == {"enriched", "quarantine", "result"}
        assert main(run_args) == 1
