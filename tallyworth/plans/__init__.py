"""Batch jobs that read inputs from a data directory, apply operators and models, and persist outputs as needed.

Every job takes a SparkSession and the data directory and returns its result. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs that read the invoice dump
or scoring requests take ``dump_path`` or ``requests_path`` to read the CSV files from another location.
"""
