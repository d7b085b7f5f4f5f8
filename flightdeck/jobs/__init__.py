"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the warehouse's input tables
from ``tables_dir`` and returns the job's result as a DataFrame.

Jobs that persist tables (Silver, Gold, facts, history, stream state) write under the
shared folder named by ``spark.checkpoint.dir``; see :mod:`flightdeck.sources.storage`.
"""
