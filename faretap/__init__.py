"""faretap: daily fare-card tap analytics on Apache Spark.

The package cleans raw taps from buses and shelter gates, matches bus taps to
the route each bus ran that day, and publishes daily ridership and revenue
reports, data-quality figures and rider analytics.  Everything is expressed
with the DataFrame API so Catalyst and Tungsten plan the work, whether the
session runs on a laptop or on a cluster.

Layout:

* ``functions``  - Column -> Column building blocks (flags, body numbers, dates).
* ``sources``    - readers for tap tables, lookups and CSV tap files.
* ``sinks``      - report writers: CSV, append with audit columns, layout by day,
                   upsert and replace-days.
* ``operators``  - DataFrame -> DataFrame steps (keep-first dedup, cleaning,
                   route matching, time-line scans, PageRank).
* ``plans``      - jobs that take ``(spark, tables_dir)`` and return a result.
* ``streaming``  - Structured Streaming versions of the cleaning and reports.
"""

__version__ = "0.1.0"
