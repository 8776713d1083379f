"""stratus: a weather observation pipeline built on Spark DataFrames.

Raw API responses and landing files become a bronze table of observation
records, then hourly-deduplicated silver observations, then gold tables
(daily summaries, latest snapshot, per-city statistics, model features),
then next-day temperature models trained with Spark ML, and finally the
ranking, trend and forecast views a dashboard serves.

Layout:

* ``functions``  - Column expressions (weather codes, calendar, comfort indices)
* ``sources``    - reading landing files, API payloads and stored tables; sinks
* ``operators``  - DataFrame -> DataFrame steps (clean, rollup, features, serving)
* ``ml``         - training matrix, splits, imputation, models and reports
* ``streaming``  - incremental bronze, silver and daily maintenance
* ``plans``      - whole jobs and the named queries over a data folder
"""

__version__ = "0.1.0"
