"""Helpers shared by the streaming jobs.

Sources are Parquet folders read with ``readStream``; a job runs with an ``availableNow``
trigger (process everything there is, in one or more micro-batches, then stop) or any other
trigger the caller chooses. Jobs with running state keep it in Spark's state store and emit
changed rows in update mode into a change log. The current table is the newest change of every
key. Folders of the log are folded as it grows, so reading it costs about the same after many
small batches as after few large ones; a batch replayed after a failure is not written again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.folders import FolderTable
from platewise.sources.tables import table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a table's Parquet files (schema taken from the files themselves).

    A table stored as a folder of files streams that folder; a table stored as one file
    streams its folder restricted to that file name."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest change of every key in a change log (a grouped ``max_by`` on batch_id)."""
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def change_log_sink(out_dir: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink adding each micro-batch's rows, one per key, to the change log at ``out_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        log = FolderTable(batch.sparkSession, out_dir, fold=lambda rows: _newest(rows, keys))
        if batch_id > log.notes.get("batch", -1):
            log.add(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch=batch_id)

    return write


def current_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The current row of every key in the change log that `change_log_sink` writes."""
    return _newest(FolderTable(spark, out_dir).read(), keys).drop("batch_id")


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "update") -> None:
    """Process all available input from the checkpointed position, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
