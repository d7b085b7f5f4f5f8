"""flightdeck: a Spark-native flight-operations warehouse.

Loads flight, weather and aircraft-utilization feeds incrementally, stages them into
deduplicated Silver tables, maintains a star schema with keyed upserts and type-2
aircraft history, checks data at every layer, and combines the facts into a daily view
of conditions at each airport, using DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
