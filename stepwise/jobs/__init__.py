"""The service's data jobs, each a function of (spark, base_dir).

``base_dir`` is the folder holding the service's tables as
``<name>.parquet``.  Each job module also exposes the DataFrame-level
functions the jobs are built from, so they can run on any input.
"""
