"""clickloom: clickstream ETL and analytics on Apache Spark.

Parquet datasets are bound as named tables, shaped with DataFrame
expressions or Spark SQL, and published as Parquet or as keyed records in a
key-value store.  The flagship job turns raw tracking events into the
distinct pages each profile viewed, split by a first-entry flag, and
publishes the size of every set under a composite key.
"""

__version__ = "0.1.0"
