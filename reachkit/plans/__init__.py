"""Named jobs. Each takes a session and a data folder (plus optional parameters) and returns a DataFrame.

The data folder holds one Parquet table per name (``site_views.parquet`` and so
on). Jobs that keep state or write tables put them in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""
