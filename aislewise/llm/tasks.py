"""Helpers for running Python inside Spark tasks on size-bounded blocks of text."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import aislewise

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(aislewise)

BLOCK_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]


class _PickleByValue:
    """Wrapper that serializes a value along with its class definitions and unpickles to the value itself."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. It is deserialized once per Python worker rather than once per task."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def to_python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a list of `str` or `bytes`; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def slice_by_size(sizes: np.ndarray, max_size: int = BLOCK_BYTES) -> list[slice]:
    """Split rows into consecutive slices whose sizes total at most `max_size`, excluding each slice's first row."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_size)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split a task's batches into blocks with `slice_by_size`, sized by a non-null string or binary column."""
    return (
        batch[block]
        for batch in batches
        for block in slice_by_size(byte_sizes(batch[column]), block_bytes)
    )


def blockwise_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to a non-null string or binary column, one block at a time."""

    @arrow_udf(return_type)
    def apply_blockwise(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(values[block])
                for block in slice_by_size(byte_sizes(values), block_bytes)
            ]
        )

    return apply_blockwise
