"""Named jobs over a data folder, plus the catalog and workspace they share.

Each job takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``, and returns a DataFrame. Jobs that stream write their
tables, checkpoints and catalog entries under a fresh workspace folder.
"""
