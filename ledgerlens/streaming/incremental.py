"""Incrementally maintained report tables driven by Structured Streaming.

Each micro-batch of new input rows is handled in `foreachBatch` in two
idempotent steps:

1. The batch's rows are appended to a store partitioned by (date, batch id).
   A replayed batch rewrites exactly its own partitions, so a restart after a
   stop never counts a row twice.
2. The report rows of every date the batch touched are recomputed from the
   store and written over those date partitions of the result table
   (dynamic partition overwrite), which is an upsert on the report key.

Late rows therefore update their own day, and the finished table equals the
batch report over all input whatever the arrival order. Progress lives in a
checkpoint folder under the cluster's shared checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import ledgerlens
from ledgerlens.session import output_root


def stream_folder(spark: SparkSession, name: str, source: str, out_dir: str | None = None) -> str:
    """Folder of one incremental report for one source (store, result, checkpoint)."""
    tag = hashlib.sha1(f"{ledgerlens.__version__}|{source}".encode()).hexdigest()[:12]
    return f"{output_root(spark, out_dir)}/streams/{name}/{tag}"


def _source_location(source: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to stream. A table stored as one local file is
    streamed from its folder with a filter on its name; a table stored as a
    folder of files is streamed as it is."""
    local = source[len("file:"):] if source.startswith("file:") else source
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local) or ".", os.path.basename(local)
    return source, None


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of `source` as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name_filter = _source_location(source)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder)


def run_batches(stream: DataFrame, folder: str, handle: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Hand every batch of available input to `handle(rows, batch id)`, which must give the
    same result when a stopped batch is handed to it again. Progress is kept in `folder`."""
    (stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows under its id; a replayed batch replaces only itself."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows stored by `write_batch` (columns of `schema`, and batch_id), of the batches
    with an id below `before` if given. Nothing stored yet gives no rows."""
    with_id = T.StructType.fromDDL(schema).add("batch_id", "long")
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location):
        return spark.createDataFrame([], with_id)
    stored = spark.read.schema(with_id).parquet(path)
    return stored if before is None else stored.where(F.col("batch_id") < before)


def run_incremental(spark: SparkSession, source: str, schema: T.StructType, name: str,
                    prepare: Callable[[DataFrame], DataFrame], date_col: str,
                    report: Callable[[DataFrame], DataFrame], result_columns: list[str],
                    out_dir: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Run the stream over `source` until all available input is processed.

    `prepare` maps raw rows to the stored columns (it must keep `date_col`). `report`
    maps all stored rows of the dates that a batch touched to their report rows. The
    dates are literals in that read, so Spark opens no other date's files. Returns the
    result folder."""
    folder = stream_folder(spark, name, source, out_dir)
    store_path, result_path = f"{folder}/store", f"{folder}/result"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).withColumn("batch_id", F.lit(batch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(date_col, "batch_id").parquet(store_path))
        # at most one row per calendar date
        dates = [row[0] for row in rows.select(date_col).distinct().collect() if row[0] is not None]
        stored = rows.sparkSession.read.schema(rows.schema).parquet(store_path).drop("batch_id")
        (report(stored.where(F.col(date_col).isin(dates))).select(*result_columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(result_path))

    run_batches(read_stream(spark, source, schema, max_files_per_trigger), folder, handle)
    return result_path


def read_result(spark: SparkSession, result_path: str, schema: T.StructType) -> DataFrame:
    """The maintained report table, columns in report order."""
    return spark.read.schema(schema).parquet(result_path).select(*schema.fieldNames())
