"""Gold facts and their incremental maintenance.

Three facts share one mechanism (:class:`FactSpec`): flights are merged by load time, so
late flights and corrections reach the fact; weather and utilization are merged by
business date, so rows for dates the fact already covers are dropped, as the warehouse
has always done (a full refresh recovers them).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import date_key, month_number, strict_date
from flightdeck.operators.dedup import keep_latest
from flightdeck.operators.incremental import (
    APPEND_NEW_COLUMNS,
    IGNORE_NEW_COLUMNS,
    PartitionedTable,
    evolve_schema,
    null_safe_match,
    rows_after_date,
    rows_after_time,
)
from flightdeck.schemas import (
    FACT_FLEET_COLUMNS,
    FACT_FLIGHT_COLUMNS,
    FACT_WEATHER_COLUMNS,
    FLEET_KEY,
    FLIGHT_KEY,
    WEATHER_KEY,
)

PARTITION_COLUMN = "fact_month"


@dataclass(frozen=True)
class FactSpec:
    name: str
    key: list[str]
    date_column: str
    columns: list[str]
    dropped: list[str]
    mark: str  # "ingest" merges rows loaded after the newest load; "date" rows dated after the newest date
    schema_policy: str

    def to_fact(self, silver: DataFrame) -> DataFrame:
        """date_key first, then the Silver columns without the dropped lineage columns;
        columns Silver gained later follow, or are ignored, per the schema policy."""
        shaped = silver.drop(*self.dropped).withColumn("date_key", date_key(self.date_column))
        return evolve_schema(self.columns, shaped, self.schema_policy)

    def partition_value(self) -> Column:
        return month_number(self.date_column)

    def track(self) -> Column:
        """What the mark is the maximum of: load times in microseconds, or dates in days, since 1970."""
        return F.unix_micros("_ingested_at") if self.mark == "ingest" else F.unix_date(self.date_column)

    def table(self, spark, path: str) -> PartitionedTable:
        return PartitionedTable(spark, path, PARTITION_COLUMN)


FLIGHT_FACT = FactSpec(
    "fact_flight_performance", FLIGHT_KEY, "flight_date", FACT_FLIGHT_COLUMNS, ["_source_file"], "ingest",
    APPEND_NEW_COLUMNS,
)
WEATHER_FACT = FactSpec(
    "fact_weather_observation", WEATHER_KEY, "observation_date", FACT_WEATHER_COLUMNS,
    ["_ingested_at", "_source_file"], "date", APPEND_NEW_COLUMNS,
)
FLEET_FACT = FactSpec(
    "fact_aircraft_utilization", FLEET_KEY, "flight_date", FACT_FLEET_COLUMNS, ["_ingested_at", "_source_file"],
    "date", IGNORE_NEW_COLUMNS,
)


def pending_changes(spec: FactSpec, silver: DataFrame, mark: int | None) -> DataFrame:
    """Silver rows the next incremental run merges; all rows when the fact is empty."""
    if spec.mark == "ingest":
        return rows_after_time(silver, "_ingested_at", mark)
    return rows_after_date(silver, spec.date_column, mark)


def merge_into_fact(spec: FactSpec, table: PartitionedTable, silver: DataFrame) -> None:
    """One incremental run: merge Silver rows beyond the fact's mark into the stored fact.

    The mark is noted with the fact, so finding it reads no fact rows; an existing but empty fact
    has none and counts as a first build. Rows of withdrawn loads stay out.
    """
    merge_changes(spec, table, pending_changes(spec, silver, table.note("mark")))


def full_refresh(spec: FactSpec, table: PartitionedTable, silver: DataFrame) -> None:
    """Replace the whole fact from all Silver rows; its mark restarts from the new data.

    If loads have been withdrawn, stage ``silver`` from :func:`accepted` raw rows.
    """
    table.overwrite(spec.to_fact(accepted(table, silver)), spec.partition_value(), spec.key, spec.track())


def _loaded_between(spans: list[list[int]]) -> Column:
    """Whether a row was loaded in one of several spans of time (microseconds, the end excluded)."""
    inside = F.lit(False)
    for since, until in spans:
        inside = inside | ((F.col("_ingested_at") >= F.timestamp_micros(F.lit(since))) & (F.col("_ingested_at") < F.timestamp_micros(F.lit(until))))
    return inside


def accepted(table: PartitionedTable, rows: DataFrame) -> DataFrame:
    """Rows without those of loads that were withdrawn from a fact."""
    spans = table.note("withdrawn")
    return rows.where(~_loaded_between(spans)) if spans and "_ingested_at" in rows.columns else rows


def withdraw_loads(spec: FactSpec, table: PartitionedTable, raw: DataFrame, raw_key: list[Column], stage: Callable[[DataFrame], DataFrame], since: int, until: int) -> DataFrame:
    """Take the rows loaded from ``since`` until before ``until`` (microseconds) back out of a fact.

    Each fact row of those loads gives way to the latest version of its key among the other loads
    in ``raw``, or is removed if there is none; only its months are rewritten. The span is noted
    with the fact, so later merges leave those loads out, and withdrawing them again changes
    nothing. ``raw_key`` gives the fact's key for raw rows. Returns one row per key that changes:
    ``old`` and ``new``, the staged row before and after (NULL if removed).
    """
    span, spans = [since, until], table.note("withdrawn") or []
    noted = spans if span in spans else [*spans, span]
    fact = table.read()
    faulty = fact.where(_loaded_between([span]))
    keys = faulty.select(*(F.col(c).alias(f"__{c}") for c in spec.key))
    match = F.lit(True)
    for column, name in zip(raw_key, spec.key):
        match = match & column.eqNullSafe(F.col(f"__{name}"))
    earlier = stage(raw.where(~_loaded_between(noted)).join(keys, match, "left_semi"))

    def restore(stored: DataFrame, withdrawn: DataFrame) -> DataFrame:
        kept = stored.join(withdrawn, null_safe_match(stored, withdrawn, spec.key), "left_anti")
        restored = spec.to_fact(earlier).withColumn(PARTITION_COLUMN, spec.partition_value())
        return kept.unionByName(restored, allowMissingColumns=True)

    if not table.merge(faulty, spec.key, spec.partition_value(), combine=restore, withdrawn=noted) and noted != spans:
        table.annotate(withdrawn=noted)
    old, new = faulty.select(F.struct("*").alias("old")), earlier.select(F.struct("*").alias("new"))
    same = F.lit(True)
    for name in spec.key:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    return old.join(new, same, "left")


def read_fact(spec: FactSpec, table: PartitionedTable, extra: list[str] = ()) -> DataFrame:
    """The stored fact with its declared columns (and any evolved ones) in order."""
    stored = table.read()
    columns = [*spec.columns, *(c for c in extra if c not in spec.columns)]
    return stored.select(*columns)


def merge_loads(
    spec: FactSpec,
    table: PartitionedTable,
    raw: DataFrame,
    stage: Callable[..., DataFrame],
    date_text_column: str,
) -> None:
    """Apply the daily incremental run of every load in ``raw``, in load order, at once.

    Run L of daily operation stages every row loaded up to L and merges what lies beyond
    the fact's mark. Only keys loaded at L can pass that mark, and for them the staged
    version is the one load L alone would stage. Hence:

    * load-time marks: each load's rows pass, and the latest load of a key wins, which
      is staging all rows of the batch after the fact's mark;
    * date marks: the mark before load L is the newest date among earlier loads (and the
      fact), so each load's contribution is its own staged rows dated after that mark;
      a key enters at the first load that dates it past the mark and never changes, so
      contributions never collide.

    The marks before each load come from one small aggregate (one row per load), and
    the merge is a single write of the touched partitions, however many loads the batch
    holds: a backfill of a year costs about as much as one rebuild, and a streaming
    micro-batch of one load costs one daily run.
    """
    raw, mark = accepted(table, raw), table.note("mark")
    if spec.mark == "ingest":
        changes = stage(rows_after_time(raw, "_ingested_at", mark))
        merge_changes(spec, table, changes)
        return
    load = F.unix_micros("_ingested_at")
    per_load = raw.groupBy(load.alias("load_micros")).agg(F.max(F.unix_date(strict_date(date_text_column))).alias("newest"))
    loads = sorted((r["load_micros"], r["newest"]) for r in per_load.collect())
    if not loads:
        return
    stored = table.read()
    fact_is_empty = stored is None or (mark is None and stored.limit(1).count() == 0)
    marks, newest = [], mark
    for index, (load_micros, load_newest) in enumerate(loads):
        takes_all = fact_is_empty and index == 0
        marks.append((load_micros, takes_all, newest))
        if load_newest is not None and (newest is None or load_newest > newest):
            newest = load_newest
    schema = "load_micros long, takes_all boolean, mark_before long"
    mark_table = F.broadcast(raw.sparkSession.createDataFrame(marks, schema))
    staged = stage(raw, per_load=True).withColumn("load_micros", load)
    passed = staged.join(mark_table, "load_micros").where(
        F.col("takes_all") | (F.unix_date(spec.date_column) > F.col("mark_before"))
    )
    first_entry = keep_earliest_load(passed, spec.key, raw)
    merge_changes(spec, table, first_entry.drop("load_micros", "takes_all", "mark_before"))


def keep_earliest_load(df: DataFrame, key: list[str], raw: DataFrame | None = None) -> DataFrame:
    """One row per key: the one from the earliest load. ``raw`` holds the rows that ``df`` was staged from."""
    return keep_latest(df, key, [-F.col("load_micros")], counted=raw)


def merge_changes(spec: FactSpec, table: PartitionedTable, silver_changes: DataFrame) -> None:
    """Upsert Silver rows into a fact, less those of withdrawn loads."""
    changes = accepted(table, silver_changes)
    changes = spec.to_fact(changes)
    target_columns = table.columns()
    if spec.schema_policy == IGNORE_NEW_COLUMNS and target_columns is not None:
        changes = changes.select(*(c for c in target_columns if c in changes.columns))
    table.merge(changes, spec.key, spec.partition_value(), spec.track())
