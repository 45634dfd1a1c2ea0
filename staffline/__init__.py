"""staffline: workforce records and their logs as Spark DataFrame jobs.

The package validates employee intake in bulk, joins employees to their code
catalogs, computes headcount reports, applies keyed changes to table
snapshots, loads and writes SQL text dumps, and turns web request logs into
access, audit and rate-limit reports, in batch and as Structured Streaming
jobs.

Layout:

- ``functions``: column expressions (trimming, ids, dates, text repair).
- ``sources``: table readers and writers (Parquet, JSON lines, SQL dumps, JDBC).
- ``operators``: DataFrame -> DataFrame transformations.
- ``plans``: whole jobs over a folder of tables, each ``(spark, tables_dir)``.
- ``streaming``: the streaming forms of the jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session", "specs"]
