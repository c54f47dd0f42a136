"""Packaged jobs: each is a function of ``(spark, data_dir)`` that reads the
source tables stored as ``<data_dir>/<name>.parquet`` and returns the job's
result as a DataFrame (jobs that write tables return them read back)."""
