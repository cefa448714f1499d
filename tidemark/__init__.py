"""tidemark: keyed event-stream analytics on Spark.

Running and tumbling-window aggregates, interval and window joins, watermark
auditing and late-data handling, timer-driven alerts and event-sequence
detection, written as plain DataFrame functions for Spark tables and
Structured Streaming.

Layout:

* ``tidemark.functions`` – column helpers (epoch milliseconds, line parsing)
  and the distributed running scan that the ordered operators build on.
* ``tidemark.sources`` – typed readers for the feeds, the message-bus codec
  and the replay/landing helpers that feed stream jobs.
* ``tidemark.operators`` – the operators themselves, one module per family.
* ``tidemark.plans`` – ready-made jobs binding operators to the stored feeds;
  each takes ``(spark, base_dir)`` and returns a DataFrame.
* ``tidemark.streaming`` – Structured Streaming forms of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
