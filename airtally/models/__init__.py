"""Prediction and segmentation models trained with Spark ML.

Training data is first aggregated into distinct weighted examples, so the archive is scanned once
and the optimizer iterates only over the aggregate. Models and evaluation metrics are written to
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
