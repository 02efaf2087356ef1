"""Arrow flat map with bounded batch sizes, the single entry point for file bytes into Python."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clipyard.runtime import use_small_batches

_BATCH_BYTES = 4 << 20
_SLICE_BYTES = 1 << 20


def _to_python_list(column: pa.Array) -> list:
    """Convert like ``to_pylist``, but avoid creating an Arrow scalar per value for common types."""
    arrow_type = column.type
    if column.null_count or not len(column):
        return column.to_pylist()
    if pa.types.is_struct(arrow_type) and arrow_type.num_fields:
        field_names = arrow_type.names
        field_values = map(_to_python_list, column.flatten())
        return [dict(zip(field_names, values)) for values in zip(*field_values)]
    if pa.types.is_list(arrow_type):
        items = _to_python_list(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            items[start:stop]
            for start, stop in pairwise((offsets - offsets[0]).tolist())
        ]
    if pa.types.is_integer(arrow_type) or arrow_type in (pa.string(), pa.binary()):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _iter_rows(columns: pa.RecordBatch) -> Iterator[tuple]:
    """Yield rows as Python tuples. Conversion copies the data, so it is done one slice at a time."""
    rows_per_slice = _SLICE_BYTES * len(columns) // max(columns.nbytes, 1) + 1
    for start in range(0, len(columns), rows_per_slice):
        yield from zip(
            *map(_to_python_list, columns.slice(start, rows_per_slice).columns)
        )


def flat_map_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    input_cols: Sequence[Column],
    row_fn: Callable[..., Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Return one row per tuple yielded by ``row_fn(*input_cols)``, alongside ``keep_cols``.

    ``output_schema`` is the DDL schema of those tuples. Input and output are streamed a few
    megabytes at a time, so worker memory scales with the largest row, not with the partition size
    or the expanded size of an archive or recording. Unlike a scalar UDF, ``row_fn`` is never
    re-evaluated for a filter on its result.
    """
    use_small_batches(df.sparkSession)
    aliased_inputs = [
        column.alias(f"_input{index}") for index, column in enumerate(input_cols)
    ]
    projected_df = df.select(*keep_cols, *aliased_inputs)
    n_keep_cols = len(keep_cols)
    output_fields = StructType.fromDDL(output_schema).fields
    output_types = [to_arrow_type(field.dataType) for field in output_fields]
    schema = StructType(projected_df.schema.fields[:n_keep_cols] + output_fields)
    column_names = schema.names

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ):
        take_indices = pa.array(row_indices)
        passthrough_arrays = [
            column.take(take_indices) for column in batch.columns[:n_keep_cols]
        ]
        output_arrays = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*results), output_types)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + output_arrays, column_names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_bytes = [], [], 0
            input_batch = batch.select(range(n_keep_cols, batch.num_columns))
            for row_index, values in enumerate(_iter_rows(input_batch)):
                for result in row_fn(*values):
                    row_indices.append(row_index)
                    results.append(result)
                    buffered_bytes += sum(map(sys.getsizeof, result))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return projected_df.mapInArrow(process_batches, schema)
