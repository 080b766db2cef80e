"""railfeed: a Spark-native engine for a rail-disruption JSON feed.

Repeated snapshots of a disruption feed are validated, typed, de-duplicated by
record id and flattened into a table of affected stations.  Every step is a
plain ``DataFrame -> DataFrame`` transform, so the same code serves batch
backfills and Structured Streaming jobs.
"""

__version__ = "0.1.0"
