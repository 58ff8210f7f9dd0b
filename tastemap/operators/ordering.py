"""Global order without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row to one
task.  ``positions`` instead range-partitions the rows, numbers them inside
each sorted partition, checkpoints that numbering to the reliable checkpoint
folder (so a lost executor cannot renumber anything), and adds each
partition's offset from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.storage import checkpoint_root

_PART = "_part"
_MONO = "_mono"


def positions(
    df: DataFrame,
    order: list[str],
    name: str = "position",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with a bigint column ``name`` numbering its rows in ``order``, from ``start``.

    Ties in ``order`` are numbered in an arbitrary but fixed way; callers pass
    a unique order to get a unique numbering.
    """
    checkpoint_root(df.sparkSession)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id = (partition index << 33) + row number in the partition
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window and the broadcast are bounded by n.
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = ranged.join(F.broadcast(offsets), _PART, "inner").withColumn(
        name, (F.col("_offset") + local + F.lit(start)).cast("bigint")
    )
    return numbered.drop(_PART, _MONO, "_offset")


def dense_index(ids: DataFrame, column: str, name: str = "idx") -> DataFrame:
    """Distinct values of ``column`` with their 0-based rank in code-point order (int)."""
    distinct = ids.select(column).distinct()
    ranked = positions(distinct, [column], name=name, start=0)
    return ranked.withColumn(name, F.col(name).cast("int"))
