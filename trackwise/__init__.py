"""trackwise: event-log analytics on Spark.

Reads application tracking logs, conforms them, and reports page views and unique users,
experiment-tag checks, date conversions and JSON payload views, all as lazy DataFrames
built from Spark's own functions.
"""

__version__ = "0.1.0"
