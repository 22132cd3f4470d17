"""Micro-batch stream processing with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowgraft.errors import RowgraftError
from rowgraft.io.formats import PARQUET, FileFormat
from rowgraft.io.location import Location, PathLike
from rowgraft.io.scratch import scratch_scope
from rowgraft.io.tables import require_writable


def read_file_stream(
    spark: SparkSession,
    input_dir: PathLike,
    schema: StructType | str,
    file_format: FileFormat = PARQUET,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory recursively as a file stream. CSV headers must match the schema."""
    reader = spark.readStream.format(file_format.name).schema(schema)
    reader = reader.options(**file_format.read_options(), enforceSchema=False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(
        Location(spark, input_dir).require().literal, recursiveFileLookup=True
    )


@dataclass(eq=False)
class StreamJob:
    """A streaming job that calls ``handle`` on each micro-batch; ``read`` loads its ``output``.

    After an interruption, Spark replays the last batch with the same batch ID. The tables in
    :mod:`rowgraft.io.batches` commit each ID once, so a restart neither loses nor duplicates data.
    ``on_start`` receives the checkpoint location, where the job may store its own metadata.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    output: Location
    read: Callable[[], DataFrame]
    on_start: Callable[[Location], None] | None = None
    _refusal: RowgraftError | None = field(default=None, init=False, repr=False)

    def start(
        self, checkpoint: PathLike, *, overwrite: bool = False, **trigger
    ) -> StreamingQuery:
        """Start the query or resume from the checkpoint. ``trigger`` is passed to Spark's writer.

        On a fresh start the output must not exist, unless ``overwrite`` is set to move it aside.
        """
        checkpoint_dir = Location(self.stream.sparkSession, checkpoint)
        if not (checkpoint_dir / "offsets").children():
            require_writable(self.output, overwrite)
            self.output.set_aside()
        if self.on_start:
            self.on_start(checkpoint_dir)
        self._refusal = None
        writer = self.stream.writeStream.foreachBatch(self._process)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", checkpoint_dir.path).start()

    def run(self, checkpoint: PathLike, *, overwrite: bool = False) -> None:
        """Process all currently available data, then stop."""
        query = self.start(checkpoint, overwrite=overwrite, availableNow=True)
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if self._refusal is None:
                raise
            raise self._refusal from exc

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope():
                self.handle(batch, batch_id)
        except RowgraftError as exc:
            self._refusal = exc
            raise
