"""Incremental maintenance of keyed tables stored as month-partitioned Parquet.

* high-water marks: the newest load time or business date merged into a target so far, noted with it;
* ``upsert``: replace rows matched by key (NULL-safe) and add the rest, never delete;
* ``PartitionedTable.merge``: apply an upsert by rewriting only the partitions the
  changes touch, into a new folder that becomes visible in one step;
* schema evolution: append new source columns, or ignore them.

Every key contains its business date, so a row never moves between partitions, and a
daily merge reads and rewrites a few months however large the table grows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightdeck.operators.dedup import latest_of_dealt

VERSIONS = "_versions"
_INCOMING, _REPLACED = "__incoming", "__replaced"

APPEND_NEW_COLUMNS = "append_new_columns"
IGNORE_NEW_COLUMNS = "ignore"


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition matching ``keys`` with NULL equal to NULL."""
    condition = None
    for key in keys:
        term = left[key].eqNullSafe(right[key])
        condition = term if condition is None else condition & term
    return condition


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in ``changes``, plus all of ``changes``.

    ``changes`` must be unique on ``keys``; then applying the same changes twice gives the
    same table. Columns only one side has are kept, NULL on the other side's rows.
    """
    kept = target.join(changes, null_safe_match(target, changes, keys), "left_anti")
    return kept.unionByName(changes, allowMissingColumns=True)


def evolve_schema(target_columns: Sequence[str], changes: DataFrame, policy: str) -> DataFrame:
    """Conform ``changes`` to the target: append new columns at the end, or drop them."""
    if policy == APPEND_NEW_COLUMNS:
        extra = [c for c in changes.columns if c not in target_columns]
        present = [c for c in target_columns if c in changes.columns]
        return changes.select(*present, *extra)
    if policy == IGNORE_NEW_COLUMNS:
        return changes.select(*(c for c in target_columns if c in changes.columns))
    raise ValueError(f"unknown schema policy {policy!r}")


def rows_after_date(source: DataFrame, column: str, mark_days: int | None) -> DataFrame:
    """Rows whose date ``column`` is strictly after ``mark_days`` (days since 1970); all rows without a mark."""
    if mark_days is None:
        return source
    return source.where(F.col(column) > F.date_from_unix_date(F.lit(int(mark_days))))


def rows_after_time(source: DataFrame, column: str, mark_micros: int | None) -> DataFrame:
    """Rows whose timestamp ``column`` is strictly after ``mark_micros``."""
    if mark_micros is None:
        return source
    return source.where(F.col(column) > F.timestamp_micros(F.lit(int(mark_micros))))


#: The folder name that Spark gives to the partition of NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class PartitionedTable:
    """A stored table, as Parquet partitioned by one derived column or not at all.

    Every write goes to a folder of its own (``run=<id>``) and touches no stored file. Then one
    small file, the next version, names the schema, the run that holds the rows of each
    partition, and notes such as the high-water mark. A write that stops before that leaves the
    table as it was; its folders are never read, nor in the way of later writes. Only one job
    may write to a table at a time: a second one fails when it finds a version it didn't know.
    A version never changes once written, so its content is read only once.
    """

    spark: SparkSession
    path: str
    partition_column: str | None = None
    _contents: dict[int, dict] = field(default_factory=dict, init=False, repr=False, compare=False)

    def version(self, number: int | None = None) -> dict | None:
        """A version (number, schema, partitions, notes), by default the newest; None before the first write."""
        try:
            files = self.spark.read.schema("value string").option("recursiveFileLookup", "true").text(f"{self.path}/{VERSIONS}").inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        numbered = {int(file.split("/number=")[1].split("/")[0]): file for file in files}
        for found in sorted(numbered, reverse=True) if number is None else [number]:
            if found not in self._contents:
                content = self.spark.read.text(numbered[found]).first()
                if content is None:  # a write stopped before it had any
                    continue
                self._contents[found] = json.loads(content["value"])
            return {"notes": {}, "number": found, **self._contents[found]}
        return None

    def note(self, name: str) -> object:
        """What the newest version notes under ``name``, or None; reads no rows of the table."""
        return ((self.version() or {}).get("notes") or {}).get(name)

    def annotate(self, **notes: object) -> None:
        """Add notes to the table and leave its rows as they are."""
        before = self.version()
        self._add_version(before, {**before, "notes": before["notes"] | notes})

    def _publish(self, run: str, schema: StructType, before: dict | None, replaced: Iterable[str] = (), notes: dict | None = None) -> None:
        """Make the partitions of a finished run part of the table, in place of ``before``'s and those ``replaced``."""
        fields = [f for f in schema.fields if f.name != self.partition_column]
        fields += [f for f in schema.fields if f.name == self.partition_column]
        names = {""}
        if self.partition_column:
            written = self.spark.read.schema(StructType(fields)).parquet(f"{self.path}/run={run}").inputFiles()
            names = {f.split(f"/{self.partition_column}=")[1].split("/")[0] for f in written if f"/{self.partition_column}=" in f}
        kept = {name: run for name, run in (before or {}).get("partitions", {}).items() if name not in set(replaced)}
        content = {"schema": StructType(fields).jsonValue(), "partitions": kept | {name: run for name in names}}
        self._add_version(before, {**content, "notes": (before or {}).get("notes", {}) | (notes or {})})

    def _add_version(self, before: dict | None, content: dict) -> None:
        """Write the version after ``before``. Numbers whose folder a stopped write left without content are passed over."""
        known = before["number"] if before else 0
        number = known + 1
        text = json.dumps({k: v for k, v in content.items() if k != "number"})
        row = self.spark.range(0, 1, 1, 1).select(F.lit(text).alias("value"))
        while True:
            try:
                return row.write.mode("errorifexists").text(f"{self.path}/{VERSIONS}/number={number}")
            except AnalysisException as error:
                if error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                if (self.version() or {"number": 0})["number"] != known:
                    raise RuntimeError(f"another job has written to {self.path}") from error
                number += 1

    def changed_since(self, number: int | None) -> set[str]:
        """Names of the partitions written after version ``number``; all of them if it is None."""
        before = (self.version(number) if number else None) or {"partitions": {}}
        now = self.version() or {"partitions": {}}
        return {name for name, run in now["partitions"].items() if before["partitions"].get(name) != run}

    def read(self, number: int | None = None, partitions: Iterable[str] | None = None) -> DataFrame | None:
        """The stored table, or None when nothing has been written yet.

        ``number`` asks for an earlier version, and ``partitions`` for some partitions by name.
        """
        version = self.version(number)
        if version is None:
            return None
        schema = StructType.fromJson(version["schema"])
        wanted = version["partitions"] if partitions is None else {n: version["partitions"][n] for n in partitions if n in version["partitions"]}
        paths = [f"{self.path}/run={run}" + (f"/{self.partition_column}={name}" if self.partition_column else "") for name, run in wanted.items()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        return (reader.option("basePath", self.path) if self.partition_column else reader).parquet(*paths).select(*schema.fieldNames())

    def columns(self) -> list[str] | None:
        table = self.read()
        return None if table is None else [c for c in table.columns if c != self.partition_column]

    def _clustered(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Range-partition rows by (partition, key) so each task writes one or two
        partitions, sorted by key: few files per partition and tight min/max statistics,
        with no task owning a whole (possibly huge) partition."""
        by = [c for c in (self.partition_column, *keys) if c]
        return df.repartitionByRange(*by) if by else df

    def overwrite(self, df: DataFrame, partition_value: Column | None = None, keys: Sequence[str] = (), track: Column | None = None, **notes: object) -> None:
        """Replace the whole table, clustered by partition and then ``keys``; note the maximum of ``track`` as its mark."""
        rows = df.withColumn(self.partition_column, partition_value) if self.partition_column else df
        rows = self._clustered(rows, keys)
        before = self.version()
        run = self._write(rows)
        if track is not None:
            notes["mark"] = self.spark.read.schema(rows.schema).parquet(f"{self.path}/run={run}").agg(F.max(track)).first()[0]
        self._publish(run, rows.schema, before, (before or {}).get("partitions", ()), notes)

    def _write(self, rows: DataFrame) -> str:
        run = uuid.uuid4().hex
        writer = rows.write.partitionBy(self.partition_column) if self.partition_column else rows.write
        writer.parquet(f"{self.path}/run={run}")
        return run

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        partition_value: Column,
        track: Column | None = None,
        combine=None,
        also: Iterable[str] = (),
        latest: Sequence[str] = (),
        **notes: object,
    ) -> set[str]:
        """Upsert ``changes`` by ``keys``, rewriting only the partitions they touch.

        With ``latest``, the stored and the incoming version of a key compete, and the greatest
        by these columns stays. ``combine(existing, changes)`` replaces the plain upsert when
        rows must be reconciled otherwise, and ``also`` names partitions in which it may drop
        rows that no change touches. The partition must follow from the key.
        With ``track``, the greatest value merged so far is noted as the table's mark.

        Returns the names of the touched partitions. Unless the caller has cached them, the changes
        are cached for the duration of the merge so they are computed once; a first build has
        nothing to merge and isn't cached.
        """
        before = self.version()
        if before is None:
            self.overwrite(changes, partition_value, keys, track, **notes)
            return self.changed_since(None)
        cached = changes.storageLevel.useMemory
        changes = changes.withColumn(self.partition_column, partition_value)
        changes = changes if cached else changes.cache()
        try:
            part = F.col(self.partition_column)
            summary = changes.agg(
                F.collect_set(F.coalesce(part.cast("string"), F.lit(NULL_PARTITION))).alias("touched"),
                (F.max(track) if track is not None else F.lit(None)).alias("mark"),
            ).first()
            touched = {*summary["touched"], *also}
            if not touched:
                return touched
            if track is not None:
                notes["mark"] = max((m for m in (before["notes"].get("mark"), summary["mark"]) if m is not None), default=None)
            stored = self.read(partitions=touched)
            merged = self._clustered(combine(stored, changes), keys) if combine else self._merged(stored, changes, keys, latest)
            self._publish(self._write(merged), merged.schema, before, touched, notes)
            return touched
        finally:
            if not cached:
                changes.unpersist()

    def _merged(self, stored: DataFrame, changes: DataFrame, keys: Sequence[str], latest: Sequence[str]) -> DataFrame:
        """Stored and incoming rows, dealt out once in the order they are written in; the versions of a key meet there.

        So nothing is joined or sent to all tasks, and the ranges are found from the rows as they are stored.
        """
        rows = stored.withColumn(_INCOMING, F.lit(False)).unionByName(changes.withColumn(_INCOMING, F.lit(True)), allowMissingColumns=True)
        dealt = self._clustered(rows, keys)
        if latest:
            return latest_of_dealt(dealt, keys, latest, within=[self.partition_column]).drop(_INCOMING)
        same_key = Window.partitionBy(self.partition_column, F.xxhash64(*keys), *keys)
        replaced = dealt.withColumn(_REPLACED, F.max(_INCOMING).over(same_key))
        return replaced.where(F.col(_INCOMING) == F.col(_REPLACED)).drop(_INCOMING, _REPLACED)
