"""Apply Python functions to texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from panelcast.llm.columns import to_valid_utf8, with_struct_fields

BATCH_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, values: Column, func: Callable[[pa.Array], Any], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of ``values`` (non-null strings or arrays) and add the columns in ``schema``.

    ``func`` returns one Arrow array or list per field. Only ``values`` is sent from the JVM to Python.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        chunks = []
        for span in iter_batch_slices(get_lengths(batch)):
            results = zip(func(batch[span]), arrow_type, strict=True)
            arrays = [pa.array(result, field.type) for result, field in results]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    limit_arrow_batch_size(df.sparkSession)
    return with_struct_fields(df, arrow_udf(process_batch, result_type)(values))


def map_texts(
    df: DataFrame, column: str, func: Callable[[str], tuple], schema: str
) -> DataFrame:
    """Apply ``func`` to each text in ``column`` and add the columns in ``schema``."""
    return map_batches(
        df,
        to_valid_utf8(column),
        lambda texts: zip(*map(func, to_python_list(texts))),
        schema,
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(BATCH_BYTES))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Return a getter that caches ``factory(*args)`` per Python worker. ``args`` must be small enough to broadcast."""
    broadcast = spark.sparkContext.broadcast({"sources": args})

    def get_or_build() -> Any:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["sources"])
        return state["built"]

    return get_or_build


def iter_batch_slices(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive slices, each with a total size of at most ``limit`` plus one item. Items are never split."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string."""
    return (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )(values).to_numpy()


def lengths_to_offsets(lengths: Any) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concatenate_list_groups(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets[bounds] - offsets[0], lists.flatten())


def to_python_list(values: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list."""
    return values.to_numpy(zero_copy_only=False).tolist()
