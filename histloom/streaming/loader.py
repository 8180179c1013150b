"""Loading extract files as they land, with Structured Streaming.

The landing folder is a file stream.  Each micro-batch is one load run
(``foreachBatch``), so history plays the part of the keyed state and the
per-key file-time rule decides which rows are late; there is no watermark,
which would apply one lateness threshold to the whole stream and drop rows
the per-key rule accepts.

The stream's checkpoint records which files each micro-batch read, so every
landed file is consumed once.  A micro-batch's batch id and clock are derived
from its epoch, so a micro-batch replayed after a stop has the same id: if it
was already published the load skips it, and otherwise its log rows replace
those of the interrupted attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from histloom.plans.load import DeleteSources, load_history
from histloom.sources import files as fsx
from histloom.sources.landing import check_footers
from histloom.sources.store import HistoryStore
from histloom.spec import HistorySpec, Run


#: Where Spark keeps the id of the stream that a micro-batch belongs to.
STREAM_ID = "sql.streaming.queryId"


def landed_stream(
    spark: SparkSession,
    spec: HistorySpec,
    directory: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed files of ``directory`` matching ``pattern`` as a stream, declared schema.

    If ``pattern`` names a folder, its part files are the landed files.
    """
    reader = spark.readStream.schema(spec.landing_schema)
    if fsx.list_files(spark, fsx.join(directory, pattern)):
        directory = fsx.join(directory, pattern)
    else:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def epoch_runs(first: Run, hours_apart: float = 1.0) -> Callable[[int], Run]:
    """Run parameters per epoch: ids counting up from ``first``'s, clocks ``hours_apart`` later."""
    prefix, _, start = first.batch_id.rpartition("-")
    width = len(start)

    def run(epoch: int) -> Run:
        if start.isdigit():
            batch = f"{prefix}-{int(start) + epoch:0{width}d}"
        else:
            batch = f"{first.batch_id}-{epoch}"
        return first.later(batch_id=batch, hours=epoch * hours_apart)

    return run


def load_history_stream(
    spark: SparkSession,
    store: HistoryStore,
    spec: HistorySpec,
    directory: str,
    feeds: DeleteSources,
    checkpoint: str,
    runs: Callable[[int], Run],
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    on_step: Callable[[str], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts a stream that loads each micro-batch of landed files as one run.

    Epochs start at 0 again with a new checkpoint, so the batch id also holds the id
    that the checkpoint gives the stream.
    """

    def each(batch: DataFrame, epoch: int) -> None:
        check_footers(spark, batch.inputFiles(), spec.landing_schema)
        run, stream = runs(epoch), spark.sparkContext.getLocalProperty(STREAM_ID)
        run = replace(run, batch_id=f"{run.batch_id}-{stream}")
        load_history(spark, store, spec, batch, feeds, run, on_step=on_step)

    writer = (
        landed_stream(spark, spec, directory, pattern, max_files_per_trigger)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .queryName(f"load_{spec.table}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_per_file_stream(
    spark: SparkSession,
    spec: HistorySpec,
    directory: str,
    checkpoint: str,
    output: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running landed-row counts per file, kept in the stream's state store.

    Each micro-batch writes the counts it changed to ``output/epoch=<n>``,
    replacing that folder, so a replayed micro-batch writes the same rows once.
    """
    counts = (
        landed_stream(spark, spec, directory, pattern, max_files_per_trigger)
        .groupBy(spec.file_name)
        .agg(F.count(F.lit(1)).cast("long").alias("total_rows"))
    )

    def each(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/epoch={epoch}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def running_counts(spark: SparkSession, output: str, file_name: str = "sys_file_name") -> DataFrame:
    """The latest count of every file written by :func:`landed_per_file_stream`."""
    rows = spark.read.parquet(output)
    return rows.groupBy(file_name).agg(F.max_by("total_rows", "epoch").cast("long").alias("total_rows"))
