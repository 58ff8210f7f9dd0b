"""Stream sources, exactly-once epoch sinks and the run loop.

Sinks write each micro-batch into ``<table>/epoch_id=<n>`` with overwrite, so
replaying an epoch after a restart replaces what it wrote before and nothing
is counted twice; Spark's checkpoint (offsets, commits and state) decides
which epochs run again.  Readers see the union of the epochs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemap.storage import is_directory


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Table ``name`` of ``folder`` as a file stream (a folder of Parquet files, or one file)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A file source lists a folder or a glob; a single file is matched by a glob.
    source = path if is_directory(spark, path) else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def epoch_path(table: str, epoch_id: int) -> str:
    return f"{table.rstrip('/')}/epoch_id={epoch_id}"


def write_epoch(df: DataFrame, table: str, epoch_id: int) -> None:
    """Write one micro-batch's rows, replacing anything an earlier attempt wrote."""
    df.write.mode("overwrite").parquet(epoch_path(table, epoch_id))


def create_empty(spark: SparkSession, table: str, schema: StructType | str) -> None:
    """Give an epoch table an empty first epoch, so it is readable before any batch."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(epoch_path(table, -1))


def read_epochs(spark: SparkSession, table: str) -> DataFrame:
    """All epochs of an epoch table, without the epoch column."""
    return spark.read.parquet(table).drop("epoch_id")


def run_until_caught_up(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process everything available now, in as many micro-batches as the source gives, then stop.

    ``handle_batch(batch, epoch_id)`` gets each micro-batch; a rerun with the
    same ``checkpoint`` resumes after the last committed epoch.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.foreachBatch(handle_batch).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def committed_epochs(spark: SparkSession, table: str) -> list[int]:
    """The epochs of an epoch table whose write committed (their folder has _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    epochs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("epoch_id="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                epochs.append(int(name.split("=", 1)[1]))
    return sorted(epochs)


def compacted(
    spark: SparkSession,
    log: str,
    snapshots: str,
    reduce: Callable[[DataFrame], DataFrame],
    upto: int | None = None,
    snapshot_before: int | None = None,
) -> DataFrame:
    """The log reduced to its current state, starting from its latest snapshot.

    ``reduce`` folds rows of the log (and of a snapshot, which has the same
    columns) into the current state.  The latest committed snapshot (before
    ``snapshot_before`` when given) is merged with the log epochs after it, up
    to ``upto`` when given, so a reader touches one snapshot and the few
    epochs written since.
    """
    taken = [
        e for e in committed_epochs(spark, snapshots)
        if snapshot_before is None or e < snapshot_before
    ]
    rows = spark.read.parquet(log)
    if upto is not None:
        rows = rows.where(F.col("epoch_id") <= upto)
    if taken:
        base = taken[-1]
        snapshot = spark.read.parquet(snapshots).where(F.col("epoch_id") == base)
        rows = snapshot.unionByName(rows.where(F.col("epoch_id") > base))
    return reduce(rows.drop("epoch_id"))
