"""Windowed commerce-event analytics on PySpark.

The package turns raw message-broker records of a live shop (orders, user
activity, product views) into typed events and summarizes them in event-time
windows, both as batch backfills and as Structured Streaming jobs.

Layout:
  functions/  column-level helpers: payload decode/encode, epoch-aligned time buckets
  sources/    reading recorded broker feeds, replaying them as micro-batches
  operators/  DataFrame -> DataFrame building blocks (summaries, quality, analytics)
  streaming/  micro-batch sinks and the live jobs
  plans/      named end-to-end queries over a folder of feed tables
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
