"""Helpers for applying Python functions to size-bounded slices of Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text; this size keeps them in CPU cache.
_SLICE_BYTES = 1 << 19


def split_batch[T: (pa.RecordBatch, pa.Array)](batch: T) -> Iterator[T]:
    """Yield consecutive slices of ``batch``, each at most ``_SLICE_BYTES`` or a single row."""
    if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
        yield from split_batch(batch.slice(0, len(batch) // 2))
        yield from split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable],
    output_ddl: str,
    as_numpy: bool = False,
) -> DataFrame:
    """Replace ``input_cols`` with the columns declared in ``output_ddl``, computed by ``func``.

    ``func`` receives one list of values per input column and returns one sequence of the same
    length per output column. With ``as_numpy`` it receives NumPy arrays instead, which avoids
    creating a Python object per element of long arrays.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    output_fields = StructType.fromDDL(output_ddl)
    schema = StructType([*passthrough_fields, *output_fields])
    passthrough_cols = [f.name for f in passthrough_fields]
    names = schema.names
    output_types = to_arrow_schema(output_fields).types

    def convert_column(column: pa.Array) -> Sequence:
        return column.to_numpy(zero_copy_only=False) if as_numpy else column.to_pylist()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                results = func(*(convert_column(chunk[name]) for name in input_cols))
                outputs = [
                    pa.array(values, dtype)
                    for values, dtype in zip(results, output_types, strict=True)
                ]
                yield pa.record_batch(
                    [*(chunk[name] for name in passthrough_cols), *outputs], names=names
                )

    return df.mapInArrow(process_batches, schema)


def map_values(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., tuple],
    output_ddl: str,
    as_numpy: bool = False,
) -> DataFrame:
    """Like :func:`map_columns`, but ``func`` maps one row's inputs to a tuple of its outputs."""

    def apply_per_row(*columns: Sequence) -> Iterable:
        return zip(*map(func, *columns), strict=True)

    return map_columns(df, input_cols, apply_per_row, output_ddl, as_numpy)
