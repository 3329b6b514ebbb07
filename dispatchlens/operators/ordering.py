"""Order-dependent building blocks that never funnel a whole table into one task.

A global ``row_number()`` or an unpartitioned running window runs on a single
partition. These helpers give the same results with the work spread out:

* ``assign_dense_ids`` numbers rows 1..n in a given order: range-partition, sort
  within partitions, write the rows with their partition and position, count the
  written rows per partition, and add the broadcast running offsets (the offsets
  table has one row per partition).
* ``running_aggregate`` computes a running sum or max along an ordered column by
  cutting the order into fixed-width blocks: one small table of block totals gives
  each block its starting value, and a window inside each block does the rest. A hot
  partition key is spread over its blocks instead of landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.session import fresh_folder

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_dense_ids(
    df: DataFrame,
    order_cols: list[str],
    id_col: str = "id",
    base: DataFrame | int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = base + 1..n following ``order_cols`` ascending.

    ``base`` is an int or a one-row DataFrame with a single numeric column (for
    example the largest id already in a table). Ties in ``order_cols`` are numbered
    in an unspecified order.

    The ordered rows are written once to the shared folder. Counts and numbers must come
    from the same partitions: a range shuffle that runs twice draws its borders anew.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _PART_SHIFT))
        .withColumn("_pos", F.col("_mid") - F.shiftleft("_part", _PART_SHIFT))
        .drop("_mid")
    )
    path = fresh_folder(spark, "ordered_rows")
    tagged.write.parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    if isinstance(base, DataFrame):
        base_col = base.columns[0]
        offsets = offsets.crossJoin(F.broadcast(base.select(F.coalesce(F.col(base_col), F.lit(0)).cast("long").alias("_base"))))
    else:
        offsets = offsets.withColumn("_base", F.lit(int(base)).cast("long"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_base") + F.col("_before") + F.col("_pos") + F.lit(1)).cast("long"))
        .drop("_part", "_pos", "_before", "_base")
    )


def running_aggregate(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    value: Column,
    how: str,
    out_col: str,
    inclusive: bool = True,
    block_size: int = 1 << 16,
) -> DataFrame:
    """Add a running ``how`` ('sum' or 'max') of ``value`` along ``order_col``.

    ``order_col`` must be an integer column, unique within ``partition_cols``.
    ``inclusive=False`` aggregates strictly earlier rows only (NULL when none).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    blocked = df.withColumn("_v", value).withColumn("_blk", F.floor(F.col(order_col) / F.lit(float(block_size))).cast("long"))
    totals = blocked.groupBy(*partition_cols, "_blk").agg(agg("_v").alias("_bt"))
    prev_blocks = Window.partitionBy(*partition_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*partition_cols, "_blk", agg("_bt").over(prev_blocks).alias("_bp"))
    end = 0 if inclusive else -1
    in_block = Window.partitionBy(*partition_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    with_inner = blocked.withColumn("_ip", agg("_v").over(in_block))
    joined = with_inner.join(starts, [*partition_cols, "_blk"], "left")
    if how == "sum":
        both = F.when(F.col("_bp").isNull() & F.col("_ip").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_bp"), F.lit(0)) + F.coalesce(F.col("_ip"), F.lit(0))
        )
    else:
        both = F.greatest(F.col("_bp"), F.col("_ip"))
    return joined.withColumn(out_col, both).drop("_v", "_blk", "_bp", "_ip")
