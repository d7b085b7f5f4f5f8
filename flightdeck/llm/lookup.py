"""Looking up facts by keys that a large share of all rows may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has more than one in so many of all rows, so at most so many keys are.
FREQUENT = 1000


def look_up(rows: DataFrame, facts: DataFrame, key: str, times: str) -> DataFrame:
    """Add to each row the facts of its key; rows without any are left out.

    facts has one row for each key; its column times says about how many rows have that key. The
    facts of frequent keys, at most FREQUENT rows, go to the rows; the others meet in a shuffle, in
    which no key is frequent.
    """
    total = facts.agg(F.sum(times)).first()[0] or 0
    frequent = F.col(times) * FREQUENT > total
    often = F.broadcast(facts.where(frequent))
    rare = rows.join(often.select(key), key, "left_anti").join(facts.where(~frequent), key)
    return rows.join(often, key).unionByName(rare)
