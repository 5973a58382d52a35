"""Named analyses and stored-stage jobs over a data folder.

Every public query function takes ``(spark, data_dir)``, where ``data_dir``
holds ``taxi_trips.parquet``, ``taxi_zones.parquet`` and
``zone_forecasts.parquet``, and returns a ``DataFrame``. Jobs that store
tables write beneath the session's checkpoint folder.
"""
