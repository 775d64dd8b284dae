"""usagelens: usage-telemetry analytics for a coding assistant, as Spark jobs.

Raw, doubly encoded JSON log batches and staff-directory exports go in; a
validated, deduplicated star schema and the dashboard's cost, token, tool,
team and error reports come out.  Every step is a DataFrame transformation
built from Spark's own functions, so the same code runs on a laptop or a
cluster.

Layout:

* ``functions``  column expressions (number coercion, rounding, time parsing)
* ``sources``    readers of the raw inputs and of the stored warehouse
* ``operators``  validation, typing, deduplication, dimensions, reports, statistics
* ``plans``      whole jobs: batch ingestion, incremental loads, the query catalog
* ``streaming``  incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
