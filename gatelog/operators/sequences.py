"""Ordered scans that stay balanced when one group holds a large share of the rows.

A window partitioned by a group key sends each group to one task: a device
with a third of all login rows would be sorted and scanned by a single
executor.  The operators here cut a group into pieces that are scanned
independently, and fix up the few values that cross a piece boundary from a
small table with one row per piece.

* ``previous_values`` -- the previous row's values within a group (a skew-safe
  ``lag``).  Pieces are fixed-width buckets of the (time) order column; the
  boundary table has one row per bucket and is joined back, so nothing has
  to be materialised.
* ``running_totals`` -- the cumulative sum of a weight within a group, in order
  (a skew-safe running ``sum``).  Pieces are range partitions of the full sort
  key, so they adapt to any value distribution; the boundary table has one row
  per partition (bounded by the partition count) and is broadcast.
* ``number_rows`` -- each row's place in the order of all rows, which a window
  could only give by sorting them in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelog.session import checkpoint_root, shuffle_partitions

PART = "__part"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return shuffle_partitions(df.sparkSession)


def _unique(cols: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(cols))


def range_parts(df: DataFrame, sort_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``sort_cols``, tag each row with its partition number and checkpoint the result.

    Range bounds come from sampling, and the partition tag is not a pure
    function of the row, so two plans built on the same input could assign a
    row to different partitions.  Checkpointing (to the shared checkpoint
    folder, which survives executor loss) fixes one assignment that the
    in-partition scan and the boundary table then both read.
    """
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    return (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in sort_cols])
            .withColumn(PART, F.spark_partition_id()).checkpoint(eager=True))


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "number", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the place of each row from 0, without gaps, in the order of ``order`` over the whole table.

    The rows are range-partitioned and sorted where they are; what a partition
    adds to the places within it comes from a table with one row per partition.
    Rows that tie get different places in any order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    row = F.monotonically_increasing_id()  # partition in the upper bits, place in the lower 33
    rows = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order).withColumn("__row", row).checkpoint()
    part, place = F.shiftright("__row", 33), F.col("__row").bitwiseAND((1 << 33) - 1)
    sizes = rows.groupBy(part.alias(PART)).agg(F.count("*").alias("__size"))
    before = sizes.select(PART, (F.sum("__size").over(Window.orderBy(PART)) - F.col("__size")).alias("__before"))
    return rows.withColumn(PART, part).join(F.broadcast(before), PART).select(*[F.col(f"`{c}`") for c in df.columns], (F.col("__before") + place).alias(name))


def previous_values(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                    value_cols: Sequence[str], bucket_width: int, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each value column: the value of the previous row of the same group, NULL for the first.

    The first order column must be numeric (a time).  Each group is cut into
    buckets of ``bucket_width`` on it, so a busy group spreads over many
    window partitions; the previous row of a bucket's first row is the last
    row of the group's nearest earlier non-empty bucket, taken from a
    per-bucket aggregate (one row per bucket, combined map-side).  Rows that
    tie on (group, order) are ordered arbitrarily among themselves.
    """
    group_cols, order_cols, value_cols = list(group_cols), list(order_cols), list(value_cols)
    bucket = F.floor(F.col(order_cols[0]) / F.lit(bucket_width)).alias("__bucket")
    rows = df.withColumn("__bucket", bucket)
    sub = group_cols + ["__bucket"]
    w = Window.partitionBy(*sub).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    carried = _unique(value_cols)
    local = (rows.withColumn("__prev", F.lag(F.struct(*[F.col(c) for c in carried])).over(w))
             .withColumn("__first", F.row_number().over(w) == 1))
    last = rows.groupBy(*sub).agg(
        F.max(F.struct(*[F.col(c) for c in _unique(order_cols + value_cols)])).alias("__last"))
    before = last.select(*sub, F.lag("__last").over(Window.partitionBy(*group_cols).orderBy("__bucket"))
                         .alias("__before"))
    before = before.select(*[F.col(c).alias(f"__b_{c}") for c in sub], "__before")
    cond = F.lit(True)
    for c in sub:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__b_{c}"))
    joined = local.join(before, cond, "left")
    before_row = F.struct(*[F.col("__before").getField(c).alias(c) for c in carried])
    prev = F.when(F.col("__first"), F.when(F.col("__before").isNotNull(), before_row)).otherwise(F.col("__prev"))
    return joined.select(*df.columns, *[prev.getField(c).alias(prefix + c) for c in value_cols])


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: str,
                   partitions: int | None = None, name: str = "running") -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the group's rows up to and including this one, in order.

    Within a partition the sum is a window over that partition; the offset
    carried in from earlier partitions comes from per-partition totals of the
    groups that touch partition boundaries.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = group_cols + order_cols
    parted = range_parts(df, keys, partitions)
    w = Window.partitionBy(PART).orderBy(*[F.col(c).asc_nulls_first() for c in keys]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = F.struct(*[F.col(c) for c in group_cols])
    local = parted.withColumn("__g", g).withColumn(
        "__in_part", F.sum(F.col(weight)).over(w.partitionBy(PART, *group_cols)))
    # Per partition: its last group and that group's total inside the partition.
    per_part_group = parted.groupBy(PART, *group_cols).agg(F.sum(weight).alias("__t"))
    tail = per_part_group.groupBy(PART).agg(
        F.max(F.struct(*[F.col(c) for c in group_cols], F.col("__t"))).alias("__tail"))
    tail = tail.select(PART, F.struct(*[F.col("__tail").getField(c).alias(c) for c in group_cols]).alias("__g"),
                       F.col("__tail").getField("__t").alias("__t"))
    # Offset of group g entering partition p: totals of g in earlier partitions, which are all
    # partitions just before p whose last group is g (a group's rows are contiguous in range order).
    wg = Window.partitionBy("__g").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = tail.withColumn("__carry", F.coalesce(F.sum("__t").over(wg), F.lit(0)) + F.col("__t")) \
        .select(F.col(PART).alias("__from"), "__g", "__carry")
    # A group entering partition p carries the totals up to the latest earlier partition ending in it.
    firsts = parted.groupBy(PART).agg(F.min(g).alias("__g"))
    carry = (firsts.join(offsets, "__g").where(F.col("__from") < F.col(PART))
             .groupBy(PART, "__g").agg(F.max_by("__carry", "__from").alias("__carry")))
    joined = local.join(F.broadcast(carry), [PART, "__g"], "left")
    return joined.select(*df.columns, (F.col("__in_part") + F.coalesce(F.col("__carry"), F.lit(0))).alias(name))
