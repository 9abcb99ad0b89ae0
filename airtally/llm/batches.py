"""Apply Python functions to Arrow batches bounded by byte size rather than row count."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from airtally.llm.columns import column

SLICE_BYTES = 2 * 1024 * 1024


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    output_ddl: str,
    compute: Callable[..., Sequence],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``compute`` to the input arrays.

    Batches are sized by the first input, which should be the largest and must not be null. Spark
    cannot prune columns through Python, so list those not needed downstream in ``drop``.
    """
    added_schema = StructType.fromDDL(output_ddl)
    excluded_names = {name.lower() for name in (*added_schema.names, *drop)}
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in excluded_names
    ]
    fields = [*passthrough_fields, *added_schema]
    schema = StructType(
        [StructField(f"c{n}", field.dataType) for n, field in enumerate(fields)]
    )
    names = schema.names
    types = to_arrow_schema(added_schema).types
    num_inputs = len(inputs)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = compute(*batch.columns[:num_inputs])
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(results, types, strict=True)
            ]
            yield pa.record_batch(batch.columns[num_inputs:] + arrays, names)

    input_columns = [*inputs, *(column(field.name) for field in passthrough_fields)]
    aliased = df.select(
        *(value.alias(f"c{n}") for n, value in enumerate(input_columns))
    )
    return aliased.mapInArrow(append_columns, schema).toDF(
        *(field.name for field in fields)
    )


def vectorize(function: Callable[..., tuple]) -> Callable[..., Sequence]:
    """Wrap a row-wise function so that it takes arrays and returns one sequence per output."""
    return lambda *arrays: list(
        zip(*map(function, *(array.to_pylist() for array in arrays)))
    )


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each slice's first column holds about ``SLICE_BYTES``."""
    for batch in batches:
        values = batch.column(0)
        if pa.types.is_list(values.type):
            sizes = (
                pc.list_value_length(values).to_numpy()
                * values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert list lengths to boundary offsets in a flattened array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
