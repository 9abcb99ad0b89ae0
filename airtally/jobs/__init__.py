"""Batch jobs that write tables.

Each table is written to its own subdirectory of ``output``. Where ``output`` is optional, it
defaults to a new directory under ``spark.checkpoint.dir``.
"""
