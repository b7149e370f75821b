"""Helpers for running vectorized code in Spark tasks on size-bounded batches of text."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.arrays import bounded_slices
from isotherm.sources.shipping import ship_package

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 3_000_000

Batches = Iterator[pa.RecordBatch]
Value = TypeVar("Value")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_worker_cache: dict[str, Any] = {}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the workers."""
    return df.mapInArrow(_as_task(df.sparkSession, func), schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps an array of non-null texts to one value each."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    func(texts[row_slice])
                    for row_slice in _chunk_slices(texts, CHUNK_BYTES)
                ]
            )

    return F.arrow_udf(_as_task(spark, apply), return_type)


def get_or_create_cached(key: str, factory: Callable[[], Value]) -> Value:
    """Get or create a per-worker value, cached until the worker runs another operator's task."""
    if key not in _worker_cache:
        _worker_cache[key] = factory()
    return _worker_cache[key]


def iter_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of at most ``chunk_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _chunk_slices(batch["text"], chunk_bytes)
        )


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Lazily convert the rows of record batches to Python tuples."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _as_task(spark: SparkSession, func: Callable[[Iterator], Iterator]) -> Callable:
    """Ship this package to the workers and wrap ``func`` to limit memory use during and after a task.

    Text batches are copied several times in transit to a worker, so the Arrow batch size is
    reduced unless the session already configures it.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    operator_id = uuid.uuid4().hex

    @wraps(func)
    def wrapper(batches):
        _reset_cache_if_stale(operator_id)
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def _reset_cache_if_stale(operator_id: str) -> None:
    if _worker_cache.get("operator") != operator_id:
        _worker_cache.clear()
        _worker_cache["operator"] = operator_id


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return bounded_slices(np.asarray(pc.binary_length(texts)), chunk_bytes)
