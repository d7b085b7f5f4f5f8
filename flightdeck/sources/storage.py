"""Where jobs keep their state and materialized tables.

Every job that persists something (facts, history, stream progress, Gold tables) writes
under the shared folder the cluster names in ``spark.checkpoint.dir``, so state survives
the loss of any executor and is visible to all of them. A session without that setting
falls back to its table warehouse (``spark.sql.warehouse.dir``), which is shared storage
on a cluster as well. Each run takes a fresh sub-folder, and nothing here ever deletes a
path it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def work_root(spark: SparkSession) -> str:
    """The shared state folder configured for this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = _context_checkpoint_dir(spark)
    if not root:
        root = spark.conf.get(WAREHOUSE_CONF) + "/flightdeck-state"
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """A checkpoint folder set on the SparkContext (not visible through a remote session)."""
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext
        return None
    return context.getConf().get(CHECKPOINT_CONF, None) or context.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared state folder."""
    return f"{work_root(spark)}/flightdeck/{job}/{uuid.uuid4().hex}"
