"""Consecutive numbering of rows without gathering them in one task.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Here rows are range-partitioned by the ordering columns and sorted
within each partition; the position inside a partition comes from
``monotonically_increasing_id`` (whose low 33 bits count rows within the
partition), and each partition's offset is the running total of the sizes of
the partitions before it.  The offsets table has one row per partition, so
its broadcast is bounded by the partition count, not by the data.  The
numbered rows are checkpointed so a lost executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_ROW_BITS = 33


def consecutive_ids(df: DataFrame, order_by: list[str], start: Column | int = 0,
                    id_col: str = "id") -> DataFrame:
    """``df`` with ``id_col`` numbering its rows ``start, start+1, ...`` in ``order_by`` order."""
    checkpoint_root(df.sparkSession)
    mono = F.monotonically_increasing_id()
    staged = (df.repartitionByRange(*order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_mono", mono)
              .checkpoint(eager=True))
    staged = (staged
              .withColumn("_part", F.shiftright(F.col("_mono"), _ROW_BITS))
              .withColumn("_pos", F.col("_mono").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (staged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_mono", "_part", "_pos", "_offset"))
