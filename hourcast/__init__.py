"""hourcast: hourly taxi demand per pickup zone, built on Spark.

The library cleans a raw trip feed, attaches zone names, counts trips per
pickup zone and hour, derives calendar, lag and rolling features into a
location-partitioned feature store, trains one gradient-boosted tree model
for all zones on a chronological split, scores held-out hours and reports
accuracy and demand summaries as tables.

Layout:

* ``functions``  - column expressions (cleaning predicates, hour buckets,
  calendar fields, regression metrics).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks that chain with
  ``DataFrame.transform``.
* ``sources``    - typed readers and replacing writers for every stored table.
* ``plans``      - named analyses and the stored-stage jobs; each public
  function takes ``(spark, data_dir)`` and returns a ``DataFrame``.
* ``streaming``  - Structured Streaming versions of ingest, deduplication,
  hourly demand and scoring.
"""

from hourcast.config import DemandConfig

__all__ = ["DemandConfig"]
