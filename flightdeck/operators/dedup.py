"""Keep the most recent row of each business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__latest_rank"

#: As many rows as a task should sort at once; raw rows of the feeds then take about 400 MB.
ROWS_A_TASK = 1_000_000


def latest_first(order_by: Sequence[str | Column]) -> list[Column]:
    """Descending, NULLs-last sort keys: the greatest value of each column wins."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order_by]


def deal_out(df: DataFrame, keys: Sequence[str], counted: DataFrame | None = None) -> DataFrame:
    """Rows dealt out to tasks by ``keys``.

    The rows of ``counted``, which should be cheap to count and at least as many as in ``df``, tell
    whether the session's number of shuffle partitions would give tasks more than
    :data:`ROWS_A_TASK` each; if so, there are more tasks. Without it, the session's number holds.
    """
    if counted is not None:
        tasks = -(-counted.count() // ROWS_A_TASK)
        if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            return df.repartition(tasks, *keys)
    return df.repartition(*keys)


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], counted: DataFrame | None = None) -> DataFrame:
    """One row per ``keys`` (NULL parts grouping as equal): the greatest by ``order_by``.

    ``order_by`` should end in a full tie-break so the survivor is deterministic. Rows are
    dealt out by key before anything is sorted, so a task sorts its share of the keys and not
    all rows of an input file, which can be many times as large in memory. They are sorted by
    a hash of the key first: one comparison of numbers tells nearly all keys apart. With
    ``counted``, a task's share stays the same however many rows there are (see :func:`deal_out`).
    """
    return latest_of_dealt(deal_out(df, keys, counted), keys, order_by)


def latest_of_dealt(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], within: Sequence[str] = ()) -> DataFrame:
    """:func:`keep_latest` for rows that are already dealt out by ``within`` and key, which aren't shuffled again.

    ``within`` names columns that follow from the key, such as its month; the result is sorted by them.
    """
    window = Window.partitionBy(*within, F.xxhash64(*keys), *keys).orderBy(*latest_first(order_by))
    ranked = df.withColumn(_RANK, F.row_number().over(window))
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)
