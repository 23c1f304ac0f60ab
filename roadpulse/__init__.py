"""roadpulse: freeway detector analytics on Spark.

The package loads hourly loop-detector readings and station metadata, keeps a
star schema with a versioned (type 2) station dimension, derives delay and
distance measures, maintains a daily rollup incrementally and answers where
and when traffic is worst.

Layout:

* ``functions``  column expressions (calendar keys, traffic measures, parsing)
* ``operators``  DataFrame-to-DataFrame building blocks (dedupe, SCD2, fact, rollup, dimensions)
* ``sources``    readers for tables, landed text files and the landing-area listing
* ``plans``      analytic views, reports, monitoring and the stored warehouse load
* ``streaming``  Structured Streaming ingest of readings and landed files
* ``jobs``       one function per published job, taking ``(spark, tables_root)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
