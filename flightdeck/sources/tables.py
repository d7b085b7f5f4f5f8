"""Reading and writing warehouse tables (Parquet directories)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightdeck.operators.incremental import PartitionedTable
from flightdeck.schemas import TABLES


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return scan_parquet(spark, path, schema) if schema is None else scan_parquet(spark, path, schema).select("*")
    except AnalysisException:
        return None


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the warehouse's input tables from ``tables_dir/name.parquet``."""
    return scan_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", TABLES.get(name))


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a reference list (airports, carriers, aircraft) with declared types.

    CSV seeds are read with a header and no inference, so codes such as serial number
    ``038412`` keep their leading zeros; Parquet seeds are read with the same schema.
    """
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, schema=schema, enforceSchema=False)
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return a scan of what was written.

    Later models read the written table, which cuts the lineage at layer boundaries so a
    lost executor recomputes from stored files rather than from the raw feeds.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the standing table at ``path`` and return a scan of it.

    The new rows are written beside the old ones, and the table switches to them in one step, so
    it can be read at any time and a write that stops halfway changes nothing.
    :func:`read_standing` reads it.
    """
    table = PartitionedTable(df.sparkSession, path)
    table.overwrite(df)
    return table.read()


def read_standing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table last written to ``path`` by :func:`replace_table`, or None."""
    return PartitionedTable(spark, path).read()


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], then_by: Sequence[str] = ()) -> DataFrame:
    """Rewrite ``df`` range-clustered on ``columns`` so files cover disjoint value ranges.

    No value of ``columns`` is cut between two files. Within a file rows are sorted by
    ``columns`` and ``then_by``, so Parquet min/max statistics let a filtered scan skip
    files and row groups.
    """
    (
        df.repartitionByRange(*columns)
        .sortWithinPartitions(*columns, *then_by)
        .write.mode("overwrite")
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
