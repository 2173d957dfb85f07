"""Conversions between Spark's Arrow batches and NumPy arrays."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_to_numpy(list_column: ArrowColumn) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()


def to_matrix(list_column: ArrowColumn) -> np.ndarray:
    """Convert a column of non-null, equal-length lists to a matrix with one row per list."""
    return flatten_to_numpy(list_column).reshape(
        len(list_column), -1 if len(list_column) else 0
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def to_numpy_columns(batch: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    """Convert numeric columns to vectors and list columns to matrices, keyed by column name."""
    return {
        name: (
            to_matrix(column) if pa.types.is_nested(column.type) else column.to_numpy()
        )
        for name, column in zip(batch.column_names, batch.columns)
    }


def flatten_struct_fields(list_column: ArrowColumn) -> dict[str, np.ndarray]:
    """Flatten a column of struct lists into one NumPy array per field, preserving order."""
    return to_numpy_columns(pa.Table.from_struct_array(pc.list_flatten(list_column)))


def get_list_slices(list_column: ArrowColumn) -> list[slice]:
    """Return the slice that each list occupies in the flattened column."""
    end_offsets = np.cumsum(pc.list_value_length(list_column).to_numpy()).tolist()
    return list(map(slice, [0, *end_offsets], end_offsets))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
