"""Wind-farm telemetry analytics on Apache Spark.

The package turns raw turbine and weather messages, plus the maintenance and
power tables extracted from the operations database, into bronze, silver and
gold tables and the report datasets built on them. Every transform is a plain
``DataFrame -> DataFrame`` function that works on batch and streaming input;
I/O lives in :mod:`windlake.sources` and :mod:`windlake.streaming`, and whole
jobs in :mod:`windlake.plans` and :mod:`windlake.jobs`.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "jobs"]
