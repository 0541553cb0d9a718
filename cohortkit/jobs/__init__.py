"""Ready-to-run jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir/<table>.parquet`` and returns a lazy DataFrame (jobs whose purpose is
to write, write first and return what they wrote).
"""
