"""Distributed linear algebra: reduce each partition to a vector, then sum the vectors in Spark."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import aislewise

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(aislewise)

Batches = Iterator[pa.RecordBatch]


def sum_over_partitions(
    df: DataFrame, reduce_partition: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Return the element-wise sum of the length-`size` vectors that `reduce_partition` computes per partition.

    Spark aggregates by vector index, so the driver collects one vector regardless of the number of partitions.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        vector = np.asarray(reduce_partition(batches), dtype=np.float64).ravel()
        nonzero_indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"index": nonzero_indices, "value": vector[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(compute_partial_sums, "index bigint, value double")
    sums = partial_sums_df.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return total


def as_matrix(arrays: pa.ListArray, num_columns: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix, with NaN for null entries."""
    return (
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), num_columns)
    )
