"""nimbus: a Spark-native weather warehouse.

Nested JSON weather observations become a layered warehouse: a raw layer keyed by
city and instant, an intermediate layer in local wall-clock time, a readings fact
layer and a daily per-city summary, with data-quality checks, incremental refresh
and Structured Streaming ingestion. Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions.
"""

__version__ = "0.1.0"
