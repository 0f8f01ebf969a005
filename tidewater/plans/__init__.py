"""End-to-end jobs and reports.  Each job takes ``(spark, folder)`` where the
folder holds the input tables as ``<name>.parquet``, and returns a DataFrame."""
