"""meterline: taxi-trip loading and analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``   readers for the trip, zone, CSV-line, JSON-feed and document tables
- ``functions`` column expressions: text rendering, row fingerprints, exact money sums, tokens
- ``operators`` reusable DataFrame operators: insert-only merge, earliest-file selection,
                top-k per group, size-checked broadcast
- ``plans``     the end-to-end jobs and reports, each a function ``(spark, base_dir, ...)``
- ``streaming`` Structured Streaming versions of the loads and running aggregates
"""

__version__ = "0.1.0"
