"""Test helpers for measuring how many rows joins broadcast."""

from pyspark.sql import DataFrameWriter


def record_broadcasts(monkeypatch):
    """Patch Parquet writes and return a list that collects the row count of each broadcast."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer._df.collect()
        row_counts.extend(
            _iter_broadcast_row_counts(writer._df._jdf.queryExecution().executedPlan())
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return row_counts


def _iter_broadcast_row_counts(node):
    name = node.nodeName()
    if name == "BroadcastExchange":
        yield node.metrics().apply("numOutputRows").value()
    elif name == "AdaptiveSparkPlan":
        yield from _iter_broadcast_row_counts(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_broadcast_row_counts(node.plan())
    for i in range(node.children().size()):
        yield from _iter_broadcast_row_counts(node.children().apply(i))
