"""Dense, gap-free row numbers over a global order, computed in parallel.

An unpartitioned ``row_number()`` window would pull every row into one task.
Instead the rows are range-partitioned and sorted on the order keys, cut
from their lineage by a reliable checkpoint (so partition contents are
fixed), and numbered as ``offset(partition) + position in partition``.  Only
one count per partition is aggregated and broadcast; its size is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def dense_sequence(
    df: DataFrame,
    order: list[str],
    out: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 0 for the first row in ``order``, rising by one per row."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_pos")).cast("bigint")).drop(
        "_mid", "_part", "_pos", "_offset"
    )
