"""fxspark: a Spark-native store and analytics engine for daily exchange rates.

The package loads JSON rate feeds into a Parquet rate store, keeps one clean
daily series per currency, derives features (moving and expanding averages and
more), forecasts each series one day ahead from its trailing mean, and scores
the logged forecasts with seven error metrics. Every computation is a Spark
DataFrame plan: joins, aggregates, windows and generators that Catalyst plans
and executors run in parallel; nothing loops over currencies on the driver.

Layout:

* ``functions``  column expressions shared by the operators (dates, rates, metrics)
* ``sources``    table readers, the rate-service responses, staging
* ``operators``  DataFrame -> DataFrame transformations (clean series, features,
                 forecasts, scoring, audits, forecast-log reports)
* ``plans``      jobs that read and write the store (loads, upserts, daily run)
* ``streaming``  Structured Streaming jobs over landed responses
* ``queries``    one ``(spark, tables_dir) -> DataFrame`` entry point per query
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
