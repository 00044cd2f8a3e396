"""hazecast: hourly air-quality and weather analytics on Spark.

The package turns landed provider responses into a deduplicated hourly store,
derives the PM2.5 air-quality index and its health bands, profiles the store,
builds lag / rolling / horizon features, trains and compares three forecasting
models, and serves forecasts and alerts in batch or on a stream.

Layout:

- ``functions``  column expressions (index bands, calendar parts, heuristic forecast)
- ``sources``    readers and writers (the store, live polls, archive responses, reports)
- ``operators``  DataFrame -> DataFrame building blocks (dedupe, features, profiles, metrics)
- ``models``     ridge, random forest and neural network fitting and scoring
- ``plans``      whole jobs and named queries over a folder of tables
- ``streaming``  Structured Streaming ingest, alerts and forecasts
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (Pandas UDFs, mapInPandas) are pickled
# with their code, so executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
