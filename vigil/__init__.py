"""vigil: Spark-native operators that turn irregular clinical event logs into
time-aligned feature panels, treatment trajectories and policy reports.

Layers:

* ``vigil.sources``   - typed loading, ingestion, constraint checks, dataset files.
* ``vigil.functions`` - Column-level helpers (time arithmetic, lexicons, ladders).
* ``vigil.operators`` - generic DataFrame operators (temporal joins, binning,
  imputation, exact ranks and quantiles, sessionization, splits, scaling).
* ``vigil.plans``     - the intensive-care sepsis pipeline composed from them.
* ``vigil.streaming`` - Structured Streaming versions of the binned aggregates.
"""

__version__ = "0.1.0"
