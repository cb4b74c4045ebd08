"""Spark jobs for a video-viewing analytics stack and its marketplace and flight-booking services.

The package turns a Protobuf event topic into a date-partitioned fact table, computes daily
viewing metrics and retention cohorts, keeps them in versioned stores for dashboards and JSON
export, and applies catalog, order, promotion, stock and seat-booking rules to whole tables of
requests.  Every job is a DataFrame plan; Python runs only inside Arrow-batched UDFs where a
record codec or an ordered fold needs it.
"""

__all__ = ["schemas", "session"]

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's Python functions (UDF bodies, ordered folds) by value with each task,
    # so executors need only pyspark, pandas, pyarrow and protobuf installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
