"""Predefined jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables or models also take an output directory, ``out``. When rerun with the same
``out``, streaming jobs resume and batch jobs write no duplicate rows. If ``out`` is omitted, the
job uses a new directory under ``spark.checkpoint.dir``.
"""
