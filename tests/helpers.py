"""Test tables, reference queries and row comparison."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta

import duckdb

TRAIN_SCHEMA = (
    "user_id string, business_id string, stars double, rated_at timestamp_ntz, "
    "ingested_at timestamp_ntz, origin string"
)
TEST_SCHEMA = "user_id string, business_id string, stars double, rated_at timestamp_ntz"
UPLOAD_SCHEMA = "file_id bigint, line_no int, line string"
START = datetime(2020, 1, 1)


def train_rows(triples, start: datetime = START):
    """Training rows from (user, business, stars), ingested one minute apart in order."""
    rows = []
    for n, (user, item, stars) in enumerate(triples):
        at = start + timedelta(minutes=n)
        rows.append((user, item, None if stars is None else float(stars), at, at, "web"))
    return rows


def heldout_rows(triples):
    return [
        (user, item, None if stars is None else float(stars), START) for user, item, stars in triples
    ]


def write_tables(spark, folder: str, train=None, test=None, uploads=None) -> str:
    """Write the given tables as <folder>/<name>.parquet and return the folder."""
    os.makedirs(folder, exist_ok=True)
    for name, rows, schema in (
        ("train_ratings", train, TRAIN_SCHEMA),
        ("test_ratings", test, TEST_SCHEMA),
        ("upload_lines", uploads, UPLOAD_SCHEMA),
    ):
        if rows is not None:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
                os.path.join(folder, f"{name}.parquet")
            )
    return folder


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("train_ratings", "test_ratings", "upload_lines"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict(recursive=False).values())
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(got: list[tuple], want: list[tuple]):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
