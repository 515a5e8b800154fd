"""daycast: per-key daily forecasting on Spark.

Observations ``(key, time, value)`` are put on a regular calendar, their gaps
are filled, and every key gets its own Holt-Winters or ARIMA model, fitted in
parallel across the cluster. Results come back as ordinary DataFrames:
forecasts dated after the training window, model parameters, components and
diagnostics.

Subpackages:

- ``sources``   readers and writers: declaration tables, landed CSV lines,
                forecast requests, text and table sinks.
- ``functions`` column expressions shared by the jobs (price parsing,
                calendar slots, request checks).
- ``operators`` DataFrame-to-DataFrame building blocks: alignment, fills,
                decomposition, Holt-Winters, ARIMA, evaluation, profiles.
- ``plans``     end-to-end jobs that chain the operators.
- ``streaming`` Structured Streaming jobs that keep daily series and model
                state current as declaration rows arrive.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers receive the model kernels by value, so executors do not need
# this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__version__ = "0.1.0"
