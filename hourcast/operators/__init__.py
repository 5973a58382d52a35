"""``DataFrame -> DataFrame`` building blocks of the demand pipeline.

Each module groups one concern: ``cleaning`` (validity rules), ``zones``
(lookup validation and naming join), ``demand`` (trip counts per zone and
time), ``features`` (lags, rolling mean, calendar fields, split), ``model``
(assembly, boosted trees, persistence), ``evaluation`` and ``reports``
(accuracy and report tables), ``forecasts`` (stored forecasts against
actuals), ``quality`` (feed checks) and ``sketches`` (approximate summaries).
"""
