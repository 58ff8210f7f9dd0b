"""Parquet rating tables, one file or folder per table inside a data folder.

* ``train_ratings``: user_id, business_id, stars, rated_at, ingested_at, origin
* ``test_ratings``:  user_id, business_id, stars, rated_at
* ``upload_lines``:  file_id, line_no, line (raw uploaded CSV lines)

Only the columns a plan selects are read: Parquet column pruning and filter
pushdown happen in the scan.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tastemap.storage import list_folders, path_exists


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def train_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_ratings")


def test_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_ratings")


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions of a table, oldest first."""
    names = (name.partition("=") for name in list_folders(spark, path))
    numbers = sorted(int(number) for kind, _, number in names if kind == "version" and number.isdigit())
    return [number for number in numbers if path_exists(spark, f"{path}/version={number}/_SUCCESS")]


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the latest complete version of the table at ``path``; 0 if there is none."""
    return max(_versions(spark, path), default=0)


def read_version(spark: SparkSession, path: str, number: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={number}")


def write_version(df: DataFrame, path: str, number: int) -> DataFrame:
    """Write ``df`` as that version, replacing what a stopped run left of it, and read it back."""
    df.write.mode("overwrite").parquet(f"{path}/version={number}")
    return read_version(df.sparkSession, path, number)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the table at ``path``."""
    return read_version(spark, path, _versions(spark, path)[-1])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it read back.

    Every version has a folder of its own and counts once its last file, the
    marker of success, is there.  Readers (``current_table``) therefore see the
    old or the new version, also while one is written or after a stop.  Older
    versions stay until whoever owns the folder removes them.
    """
    return write_version(df, path, latest_version(df.sparkSession, path) + 1)


def write_load(df: DataFrame, path: str, load_id: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` as load ``load_id``, exactly once.

    Each load is its own ``load_id=`` partition, written whole: a rerun of the
    same load replaces only that partition, also by nothing, so no row is
    loaded twice and other loads are untouched.  Returns the load's rows.
    """
    part = f"{path}/load_id={quote(load_id, safe=' ')}"
    df.write.mode("overwrite").parquet(part)
    return df.sparkSession.read.schema(df.schema).parquet(part)
