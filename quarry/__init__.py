"""quarry: Spark-native jobs for measurement traces, wafer probe tests, warehouse SQL,
landing-zone files, message logs, and corpus, embedding and image tables.

Every job is a plain function that takes DataFrames (or a folder of Parquet tables)
and returns a DataFrame, so it composes with ``DataFrame.transform`` and lets
Catalyst plan the whole query.
"""

__version__ = "0.1.0"
