"""Numbering rows in a global order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id holds the row's place in its partition in the lower 33 bits


def with_positions(df: DataFrame, groups: list[str], order: list[str], name: str = "position") -> DataFrame:
    """Add the 0-based place of each row within its group, in ascending `order` (NULL first).

    Rows are sorted in range partitions, so one large group is spread over
    many tasks. Each row then knows its place in its partition; where a group's
    rows begin is added up from one small row per group and partition. Rows
    that are equal in `groups` and `order` get their places in any order.
    The numbered rows are checkpointed, so that the places can't change.
    """
    keys = [*groups, *order]
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    partition = F.shiftright("_at", _ROW_BITS)
    runs = (placed.groupBy(*groups, partition.alias("_partition"))
            .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    before = F.sum("_rows").over(Window.partitionBy(*groups).orderBy("_partition")) - F.col("_rows")
    starts = runs.select(F.struct("_partition", *groups).alias("_run"), (before - F.col("_first")).alias("_start"))
    return (placed.join(starts, F.struct(partition.alias("_partition"), *groups).eqNullSafe(F.col("_run")))
            .select(*df.columns, (F.col("_at") + F.col("_start")).alias(name)))
