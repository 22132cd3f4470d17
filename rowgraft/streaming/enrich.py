"""Enrichment and key validation for streaming records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.aggregates import count, count_if
from rowgraft.functions.names import Names
from rowgraft.io.batches import AppendTable
from rowgraft.io.location import Location, PathLike
from rowgraft.plans.enrichment import MISSING_KEYS, Enrichment, flag_missing_keys
from rowgraft.session import run_concurrently
from rowgraft.sources.crosswalk import Crosswalk
from rowgraft.streaming.job import StreamJob
from rowgraft.streaming.summaries import RunningSummary


def enrich_stream(
    stream: DataFrame, enrichment: Enrichment, output: AppendTable
) -> StreamJob:
    """Build a job that appends each micro-batch, enriched and validated like a static table.

    The sources are computed for the first batch and reused until the job is recreated.
    """
    enrichment = enrichment.for_batches()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not output.holds(batch_id):
            enrichment.save(
                batch, partial(output.append, batch=batch_id), output.file_format
            )

    return StreamJob(stream, process_batch, output.location, output.read)


class KeyValidator:
    """Routes incoming records by whether a crosswalk maps their ``origin`` key to ``target``.

    Maintains three tables under ``path``. ``passed`` holds the matched records with their target
    key, and ``quarantine`` holds the rest with their ``missing_keys``. ``counts`` holds running
    totals of ``records``, ``null_<origin>``, ``unplaced`` and ``passed`` for each value of
    ``count_by``.
    """

    def __init__(
        self,
        path: PathLike,
        crosswalk: Crosswalk,
        origin: str,
        target: str,
        count_by: Names,
    ):
        self._spark = crosswalk.table.sparkSession
        self._crosswalk = crosswalk.for_batches()
        self._target = target
        self._location = Location(self._spark, path)
        first_missing = F.get(MISSING_KEYS, 0)
        aggregates = {
            "records": count(),
            f"null_{origin}": count_if(first_missing == origin),
            "unplaced": count_if(first_missing == target),
            "passed": count_if(first_missing.isNull()),
        }
        self.passed = AppendTable(self._spark, self._location / "passed")
        self.quarantine = AppendTable(self._spark, self._location / "quarantine")
        self.counts = RunningSummary(
            self._spark, self._location / "counts", count_by, aggregates
        )

    def job(self, stream: DataFrame) -> StreamJob:
        """Build a job that validates a stream. Invalid records never fail the job."""
        return StreamJob(stream, self._handle, self._location, self.counts.read)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        flagged_df = flag_missing_keys(batch, self._target, [self._crosswalk]).persist()
        is_valid = F.size(MISSING_KEYS) == 0
        writes = [
            lambda: self.passed.append(
                flagged_df.filter(is_valid).drop(MISSING_KEYS), batch_id
            ),
            lambda: self.quarantine.append(flagged_df.filter(~is_valid), batch_id),
            lambda: self.counts.add(flagged_df, batch_id),
        ]
        try:
            run_concurrently(self._spark, writes)
        finally:
            flagged_df.unpersist()
