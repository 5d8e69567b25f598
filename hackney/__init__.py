"""Spark-native analytics for taxi trip records and labelled complaint text.

The package is organised by role:

* ``hackney.sources``   - typed table reads, CSV/text scans, Parquet staging and
  parsing of raw landed CSV lines.
* ``hackney.functions`` - Column expressions: great-circle distance, durations,
  hours, grid cells, text normalisation, split hashes, typed Python UDFs.
* ``hackney.operators`` - reusable DataFrame operators: coordinate filters,
  trip-vendor joins, arg-max and top-k per group, skew-safe ordered positions
  and latest-wins merges.
* ``hackney.plans``     - the batch jobs built from them (trip analytics, staging
  experiments, landing-feed ingestion, TF-IDF features and the classifier).
* ``hackney.streaming`` - Structured Streaming versions of the running jobs.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (pandas UDFs) are
# shipped with their code rather than by module name, so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
