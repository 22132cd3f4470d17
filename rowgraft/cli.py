"""Command-line interface: ``python -m rowgraft`` or ``spark-submit rowgraft/__main__.py``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from rowgraft.errors import RowgraftError
from rowgraft.io.editions import Editions
from rowgraft.io.location import Location
from rowgraft.io.store import Store
from rowgraft.io.tables import require_writable, save_output
from rowgraft.loaders.audit import audit_store
from rowgraft.loaders.compile_all import LOAD_JOBS, NAMESPACES, compile_sources
from rowgraft.loaders.police import OUTCOMES, STREET
from rowgraft.loaders.refresh import YearlyTotals
from rowgraft.plans.config import run_configured
from rowgraft.queries import (
    areas,
    cohort,
    crime,
    enrichment,
    keys,
    own_sources,
    reports,
    timed,
)
from rowgraft.session import build_session

JOB_MODULES = (enrichment, own_sources, keys, timed, reports, crime, areas, cohort)
# Maps each refreshable measure to the police files it is computed from.
REFRESH_MEASURES = {"outcomes": OUTCOMES, "incidents": STREET}
MAX_TABLES_SHOWN = 1000


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except RowgraftError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def get_extract_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs that take a session and an extract directory, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }


def _compile(options: argparse.Namespace) -> None:
    _show_tables(
        compile_sources(build_session(), options.what, options.downloads, options.store)
    )


def _load(options: argparse.Namespace) -> None:
    store = Store(build_session(), options.store)
    job, _ = LOAD_JOBS[options.job]
    job(store, options.input)
    _show_tables(store.row_counts(NAMESPACES))


def _publish(options: argparse.Namespace) -> None:
    editions = Editions(build_session(), options.editions)
    with editions.publishing() as staging_store:
        for job, path in map(LOAD_JOBS.get, dict.fromkeys(options.jobs)):
            job(staging_store, Location(staging_store.spark, options.downloads) / path)
    print(f"Published edition {editions.newest()}")


def _audit(options: argparse.Namespace) -> None:
    _show_tables(audit_store(Store(build_session(), options.store)))


def _refresh(options: argparse.Namespace) -> None:
    totals = YearlyTotals(build_session(), options.totals, options.measure)
    print(
        f"Took in {totals.merge_folder(options.input, REFRESH_MEASURES[options.measure])} new files"
    )


def _enrich(options: argparse.Namespace) -> None:
    enriched_df = run_configured(build_session(), options.config)
    if "output" in options.config:
        print(f"{options.config['output']['path']} holds {enriched_df.count()} records")
    else:
        enriched_df.show()


def _list_jobs(options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in get_extract_jobs().items()
    }
    width = max(map(len, summaries))
    sys.stdout.write(
        "".join(f"{name:{width}}  {summary}\n" for name, summary in summaries.items())
    )


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session()
    job = get_extract_jobs()[options.job]
    extract_dir = Location(spark, options.extract).require().path
    if options.output is None:
        job(spark, extract_dir).show()
        return
    output_dir = Location(spark, options.output)
    require_writable(output_dir, overwrite=False)
    accepts_output = "output" in inspect.signature(job).parameters
    result_df = (
        job(spark, extract_dir, output=output_dir)
        if accepts_output
        else job(spark, extract_dir)
    )
    saved_df = save_output(result_df, output_dir.make_folder() / "result")
    print(f"{output_dir / 'result'} holds {saved_df.count()} rows")


def _show_tables(table_stats_df: DataFrame) -> None:
    table_stats_df.orderBy("namespace", "table_name").show(
        MAX_TABLES_SHOWN, truncate=False
    )


def _read_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowgraft", description="Enrich datasets on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    compile_parser = subparsers.add_parser(
        "compile", help="build or complete the store of area sources"
    )
    compile_parser.add_argument(
        "what", nargs="?", help="must be 'all', or nothing is created"
    )
    compile_parser.add_argument(
        "--downloads", required=True, help="the folder of published files"
    )
    compile_parser.add_argument(
        "--store", required=True, help="the folder to keep the tables in"
    )
    compile_parser.set_defaults(command=_compile)

    load_parser = subparsers.add_parser(
        "load", help="run one load job; its tables must not exist"
    )
    load_parser.add_argument("job", choices=LOAD_JOBS)
    load_parser.add_argument("input", help="the published file or folder")
    load_parser.add_argument(
        "--store", required=True, help="the folder to keep the tables in"
    )
    load_parser.set_defaults(command=_load)

    publish_parser = subparsers.add_parser(
        "publish", help="run some load jobs as the next edition"
    )
    publish_parser.add_argument("jobs", nargs="+", choices=LOAD_JOBS)
    publish_parser.add_argument(
        "--downloads", required=True, help="the folder of published files"
    )
    publish_parser.add_argument(
        "--editions", required=True, help="the folder to keep the editions in"
    )
    publish_parser.set_defaults(command=_publish)

    audit_parser = subparsers.add_parser(
        "audit", help="check a store, and compare its sources' areas"
    )
    audit_parser.add_argument(
        "--store", required=True, help="the folder that holds the tables"
    )
    audit_parser.set_defaults(command=_audit)

    refresh_parser = subparsers.add_parser(
        "refresh", help="add new police files to saved yearly totals"
    )
    refresh_parser.add_argument("measure", choices=REFRESH_MEASURES)
    refresh_parser.add_argument(
        "input", help="the folder of all police files, old and new"
    )
    refresh_parser.add_argument(
        "--totals", required=True, help="the folder to keep the totals in"
    )
    refresh_parser.set_defaults(command=_refresh)

    enrich_parser = subparsers.add_parser(
        "enrich", help="enrich a file, table or stream"
    )
    enrich_parser.add_argument(
        "config", type=_read_json_file, help="a JSON file that describes the run"
    )
    enrich_parser.set_defaults(command=_enrich)

    jobs_parser = subparsers.add_parser(
        "jobs", help="list the ready-made jobs over a study extract"
    )
    jobs_parser.set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job over a study extract"
    )
    run_parser.add_argument(
        "job",
        choices=get_extract_jobs(),
        metavar="job",
        help="a name that 'jobs' lists",
    )
    run_parser.add_argument("extract", help="the folder of Parquet tables")
    run_parser.add_argument(
        "--output", help="a new folder for the result and any tables the job saves"
    )
    run_parser.set_defaults(command=_run_job)
    return parser
