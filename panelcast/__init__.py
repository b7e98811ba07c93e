"""panelcast: Spark-native processing of large panels of monthly time series.

A panel is one DataFrame holding many keyed monthly series (for example mean
temperature per region).  The library turns raw readings into a clean panel,
flags outliers, computes seasonal normals and anomalies, builds lag and rolling
features, backtests simple baselines and per-series ridge forecasts, blends and
publishes forecasts, and derives annual tables for display.

Every operator is a plain function from DataFrames to DataFrames, so it can be
chained with ``DataFrame.transform``.  Work is expressed with built-in Spark SQL
functions; Python workers are used only for the per-series ridge fits and the
recursive forecast roll-out.
"""

__version__ = "0.1.0"
