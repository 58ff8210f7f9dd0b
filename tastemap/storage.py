"""Where jobs keep what they write between steps.

Long jobs cut lineage by writing tables or checkpoints into the shared folder
the cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; tastemap never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, registering it if needed.

    Raises ``RuntimeError`` when the session names no ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if not configured:
        raise RuntimeError(
            "tastemap needs a shared checkpoint folder: set spark.checkpoint.dir"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder of that name in ``spark.checkpoint.dir`` that later sessions find again."""
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return f"{(configured or root).rstrip('/')}/{name}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh run folder and read it back.

    Used for a table many later steps read (such as the deduplicated training
    set): it is computed once, the lineage is cut, and readers get column
    pruning and vectorised scans.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    fs, hadoop_path = _filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a directory."""
    fs, hadoop_path = _filesystem(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it doesn't exist."""
    fs, hadoop_path = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]
