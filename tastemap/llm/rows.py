"""A unique integer key for every row of a document table.

Operators refer to documents by this key while they work.  Where the id column
is an integer without nulls or repeats, the id itself is the key.  Otherwise
the rows are numbered in (id, text) order with null ids last, so every row, a
repeated one included, counts as a document of its own.
"""

from __future__ import annotations

import ctypes

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType

from tastemap.operators.ordering import positions

KEY = "_row"
RECORD = "_record"


def name(column: str) -> Column:
    """The column of that exact name, dots and backticks included."""
    return F.col("`" + column.replace("`", "``") + "`")


def _unique(table: DataFrame, id_column: str) -> bool:
    if not isinstance(table.schema[id_column].dataType, (IntegerType, LongType)):
        return False
    ids = name(id_column)
    rows, distinct = table.agg(F.count(F.lit(1)), F.count_distinct(ids)).first()
    return rows == distinct


def keyed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` as (_row, text, _record): key, UTF-8 bytes (null: empty) and the whole input row.

    The input row is kept in a struct, so its columns clash with no column an
    operator adds.  Columns that a later step does not read are never scanned.
    """
    record = F.struct(*[name(c).alias(c) for c in docs.columns]).alias(RECORD)
    text = F.coalesce(name(text_column).cast("binary"), F.lit(b"")).alias("text")
    if _unique(docs, id_column):
        return docs.select(name(id_column).cast("long").alias(KEY), text, record)
    ids = docs.select(
        name(id_column).isNull().alias("_missing"), name(id_column).alias("_id"), text, record
    )
    return positions(ids, ["_missing", "_id", "text"], name=KEY, start=0).select(KEY, "text", RECORD)


def columns_of(docs: DataFrame, without: str | None = None) -> list[Column]:
    """The input columns, taken back out of ``_record``, but for the one named."""
    return [F.col(RECORD).getField(c).alias(c) for c in docs.columns if c != without]


def give_back() -> None:
    """Return freed memory to the system; idle Python workers would keep it from the steps that follow."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@F.arrow_udf(BinaryType())
def zipped(texts: pa.Array) -> pa.Array:
    """Texts compressed one by one, for shuffles that carry them whole."""
    pack = zstandard.ZstdCompressor(level=1)
    return pa.array([pack.compress(text.as_py()) for text in texts], pa.binary())


def unzipped(text: bytes) -> bytes:
    """The text that :func:`zipped` compressed."""
    return zstandard.decompress(text)
