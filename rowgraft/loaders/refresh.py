"""Yearly totals that are updated incrementally, without reloading previously ingested files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.functions.dates import leading_year
from rowgraft.io.batches import AppendTable, UpsertTable
from rowgraft.io.csv_files import FileListing
from rowgraft.io.location import Location, PathLike
from rowgraft.io.scratch import materialize, scratch_scope
from rowgraft.io.tables import create_literal_table
from rowgraft.loaders.police import PoliceFileType, read_police_files
from rowgraft.operators.joins import lookup_join


class YearlyTotals:
    """Counts of rows with a non-null ID per ``lsoa`` and ``year``, in the column named ``measure``.

    A ledger tracks ingested files, so merging the same file again is a no-op. Each merge writes its
    ledger entry first and commits by writing the totals. An entry left uncommitted by an
    interrupted merge is ignored, and the next merge replaces it.
    """

    def __init__(self, spark: SparkSession, path: PathLike, measure: str):
        self._spark = spark
        self._measure = measure
        self._ledger = AppendTable(spark, Location(spark, path) / "files")
        self._totals = UpsertTable(
            spark, Location(spark, path) / "totals", self._added_up
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Merge rows from new files, given ``file_path``, ``lsoa``, ``month`` and ``count``."""
        last_batch_id = self._totals.last_batch()
        batch_id = (last_batch_id or 0) + 1
        year = leading_year(F.col("month")).alias("year")
        id_count = F.count("count").alias(self._measure)
        counts = batch_df.groupBy("file_path", "lsoa", year).agg(id_count)
        if last_batch_id is not None:
            counts = lookup_join(counts, self.files(), "file_path", "left_anti")

        with scratch_scope():
            new_counts = materialize(counts)
            if last_batch_id is not None and new_counts.isEmpty():
                return
            self._ledger.withdraw(batch_id)
            ledger_entry = (
                new_counts.select("file_path")
                .distinct()
                .withColumn("merge_no", F.lit(batch_id))
            )
            self._ledger.append(ledger_entry, batch_id)
            self._totals.upsert(
                new_counts.dropna(subset=["lsoa", "year"]).drop("file_path"), batch_id
            )

    def merge_folder(self, root: PathLike, family: PoliceFileType) -> int:
        """Ingest new files of type ``family`` under ``root`` and return how many there were.

        Previously ingested files are not opened.
        """
        listing = FileListing(self._spark, root)
        matching_files = [
            (path, uri)
            for path, uri in listing.uri_by_path.items()
            if family.owns(path)
        ]
        paths_df = create_literal_table(
            self._spark, matching_files, "file_path string, uri string"
        )
        is_first_batch = self._totals.last_batch() is None
        new_paths_df = (
            paths_df
            if is_first_batch
            else paths_df.join(self.files(), "file_path", "left_anti")
        )
        new_paths = {row.file_path for row in new_paths_df.collect()}
        if new_paths or is_first_batch:
            files = listing.csv_files(lambda path: path in new_paths)
            raw_df = read_police_files(self._spark, files, family, uri_column="uri")
            self.merge(lookup_join(raw_df, paths_df, "uri"))
        return len(new_paths)

    def files(self) -> DataFrame:
        """Return each committed ``file_path`` with the ``merge_no`` that ingested it."""
        return self._ledger.read().filter(
            F.col("merge_no") <= (self._totals.last_batch() or 0)
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read()

    def _added_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("lsoa", "year").agg(
            F.sum(self._measure).alias(self._measure)
        )
