"""Helpers for applying Python functions to a partition's texts in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import holdfast.llm

# Pickle UDF code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(holdfast.llm)


def map_batches(
    column: Column, func: Callable[[pa.Array], Iterable[pa.Array]], return_type: str
) -> Column:
    """Apply ``func`` to each Arrow batch.

    ``func`` must produce one result per input value, in one or more arrays.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def map_elements(
    column: Column, func: Callable[[Any], Any], return_type: str
) -> Column:
    """Apply ``func`` to each value, converting one value at a time to a Python object."""
    pa_type = arrow_type(return_type)
    return map_batches(
        column,
        lambda batch: [pa.array([func(x.as_py()) for x in batch], pa_type)],
        return_type,
    )


def arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def slice_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices whose ``sizes`` sum to about ``limit``, never splitting a value."""
    sizes = sizes.fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]
