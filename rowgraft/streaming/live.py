"""Stream enrichment from sources that are republished while the job runs."""

import json
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.errors import InputError, RowgraftError
from rowgraft.io.batches import AppendTable
from rowgraft.io.editions import Edition, Editions
from rowgraft.io.location import Location
from rowgraft.io.scratch import RetainedTables
from rowgraft.plans.enrichment import SOURCE_METADATA_KEY, Enrichment, Transform
from rowgraft.streaming.job import StreamJob

# Checkpoint metadata: one file per batch with its pinned edition, and one with the source schemas.
NOTES_FOLDER = "editions"
COLUMNS_FILE = "columns.json"
_CROSSWALKS = "the crosswalks"


def enrich_live_stream(
    stream: DataFrame,
    editions: Editions,
    describe: Callable[[Edition], Enrichment],
    output: AppendTable,
    *,
    edition_column: str | None = "edition",
) -> StreamJob:
    """Build a job that enriches and appends each micro-batch using the latest edition at its start.

    ``describe`` builds the enrichment from an edition's tables. Large tables saved with keys are
    queried only for the keys in the batch. The edition number is pinned in the checkpoint before
    any data is read, so a batch replayed after a restart uses the same edition. The number is also
    added to each record as ``edition_column``.

    The job fails if a source's schema differs from that of earlier batches. A rejected batch has
    written nothing, so it uses the latest edition when the job restarts.
    """
    run = _LiveEnrichmentRun(editions, describe, output, edition_column)
    return StreamJob(
        stream, run.handle, output.location, output.read, on_start=run.keep_notes_in
    )


class _ActiveEdition(NamedTuple):
    edition: int
    enrichment: Enrichment
    transform: Transform | None


class _LiveEnrichmentRun:
    def __init__(
        self,
        editions: Editions,
        describe: Callable[[Edition], Enrichment],
        output: AppendTable,
        edition_column: str | None,
    ):
        self._editions = editions
        self._describe = describe
        self._output = output
        self._edition_column = edition_column
        self._notes: Location | None = None
        self._in_use: _ActiveEdition | None = None
        self._tables_of_edition = RetainedTables()

    def keep_notes_in(self, checkpoint: Location) -> None:
        self._notes = checkpoint / NOTES_FOLDER

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self._output.holds(batch_id):
            return
        pin_file = self._notes / str(batch_id)
        if not pin_file.exists():
            pin_file.commit_text(str(self._editions.open().number))
        try:
            with self._tables_of_edition.gathering():
                enriched_df = self._enriched(batch, int(pin_file.read_text()))
        except RowgraftError:
            pin_file.set_aside()
            raise
        self._output.append(enriched_df, batch_id)

    def _enriched(self, batch: DataFrame, edition: int) -> DataFrame:
        if self._in_use is None or self._in_use.edition != edition:
            self._in_use = None
            self._tables_of_edition.release()
            edition_enrichment = self._describe(self._editions.open(edition))
            batch_enrichment = replace(edition_enrichment, transform=None).for_batches()
            self._in_use = _ActiveEdition(
                edition, batch_enrichment, edition_enrichment.transform
            )
        _, enrichment, transform = self._in_use
        enriched_df = enrichment.apply(batch)
        self._require_same_columns(enriched_df, batch, edition)
        if self._edition_column:
            enriched_df = enriched_df.select(
                "*", F.lit(edition).alias(self._edition_column)
            )
        return transform(enriched_df) if transform else enriched_df

    def _require_same_columns(
        self, enriched_df: DataFrame, batch: DataFrame, edition: int
    ) -> None:
        actual = defaultdict(list)
        schema_file = self._notes / COLUMNS_FILE
        for field in enriched_df.schema[len(batch.columns) :]:
            actual[field.metadata.get(SOURCE_METADATA_KEY, _CROSSWALKS)].append(
                field.simpleString()
            )
        if not schema_file.exists():
            schema_file.commit_text(json.dumps(actual))
        expected = json.loads(schema_file.read_text())
        for source in expected | actual:
            if actual[source] != expected.get(source, []):
                raise InputError(
                    f"In edition {edition}, the columns of {source!r} are {actual[source]}, "
                    f"but earlier batches got {expected.get(source, [])}"
                )
