"""Enrich large datasets with external variables on Spark, without adding or dropping rows."""

from rowgraft.errors import RowgraftError
from rowgraft.io.batches import AppendTable
from rowgraft.io.csv_files import read_csv
from rowgraft.io.editions import Editions
from rowgraft.io.formats import Csv
from rowgraft.io.store import Store
from rowgraft.loaders.audit import audit_store
from rowgraft.loaders.compile_all import compile_sources
from rowgraft.operators.conform import infer_types
from rowgraft.operators.time_window import TimeWindow
from rowgraft.plans.config import run_configured
from rowgraft.plans.enrichment import Enrichment, derive_keys
from rowgraft.plans.runs import (
    enrich_in_order,
    enrich_new_records,
    enrich_or_quarantine,
    enrich_to_files,
    per_pandas_batch,
    refresh_source,
)
from rowgraft.sources.areas import StoredAreas
from rowgraft.sources.crosswalk import Crosswalk
from rowgraft.sources.extract import Extract
from rowgraft.sources.keyed import FunctionSource, TableSource
from rowgraft.sources.timed import Events, PeriodSource, VisitSource, WindowSource
from rowgraft.streaming.enrich import enrich_stream
from rowgraft.streaming.job import read_file_stream
from rowgraft.streaming.live import enrich_live_stream

__all__ = [
    "AppendTable",
    "Crosswalk",
    "Csv",
    "Editions",
    "Enrichment",
    "Events",
    "Extract",
    "FunctionSource",
    "PeriodSource",
    "RowgraftError",
    "Store",
    "StoredAreas",
    "TableSource",
    "TimeWindow",
    "VisitSource",
    "WindowSource",
    "audit_store",
    "compile_sources",
    "derive_keys",
    "enrich_in_order",
    "enrich_live_stream",
    "enrich_new_records",
    "enrich_or_quarantine",
    "enrich_stream",
    "enrich_to_files",
    "infer_types",
    "per_pandas_batch",
    "read_csv",
    "read_file_stream",
    "refresh_source",
    "run_configured",
]
