"""The places of turns in their conversations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .graphs import stored


def numbered(turns: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """Add at, the number of turns before each one in its conversation, and size, the turns of that.

    Without order, rows go by turn, null first, then by role and text. Sorted partitions are counted,
    and only these counts are added up, so a conversation may span many partitions. Rows with a
    null conv_id are one conversation.
    """
    order = [F.asc_nulls_first("conv_id"), *(order or map(F.asc_nulls_first, ("turn", "role", "text")))]
    rows = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(rows.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), "turns")
    runs = placed.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    before, size = F.sum("n").over(whole.orderBy("part")) - F.col("n"), F.sum("n").over(whole)
    runs = runs.select(F.col("conv_id").alias("of"), F.col("part").alias("in_part"), (F.col("first") - before).alias("zero"), size.alias("size"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))
    return placed.join(runs, same).select(*turns.columns, (F.col("place") - F.col("zero")).alias("at"), "size")
