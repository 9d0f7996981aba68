"""feedpulse: product analytics for an app with a news feed and a messenger, on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst prunes columns, pushes the day filters into the Parquet scan and
plans partial aggregation before every shuffle. Only `feedpulse.sources` and
`feedpulse.plans` read or write storage; nothing here collects event data to the driver.

Layout:

- ``schemas``    declared input and output schemas, the key and measure lists
- ``functions``  column builders: event days, action predicates, safe ratios, rounding, text
- ``sources``    readers for the two logs and the user and post tables, the report-table sink
- ``operators``  the report and analytics operators
- ``plans``      whole jobs: the nightly load, the morning reports, resume and backfill,
                 ingest and validation, and ``(spark, data_dir)`` entry points
- ``streaming``  Structured Streaming versions of the KPI and report jobs
"""

__version__ = "0.1.0"
