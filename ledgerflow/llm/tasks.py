"""Helpers for running vectorised Python in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.llm.arrays import bounded_slices, run_offsets
from ledgerflow.llm.columns import with_struct_fields
from ledgerflow.scratch import create_application_folder
from ledgerflow.session import get_shuffle_partitions

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Bytes of text per slice. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it. Not needed if it was passed with ``--py-files``."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(_PACKAGE.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    folder = create_application_folder(spark, "code")
    folder.publish_bytes(f"{folder.name}.zip", archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")
    _shipped_contexts.add(spark.sparkContext)


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``slice_bytes`` of non-null ``text``. A longer text gets its own slice."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[row_slice]


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema``, derived per row by ``compute`` from ``inputs``, which must include ``text``.

    Only the input columns are serialised to the Python worker.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_slices(
            map(pa.RecordBatch.from_struct_array, structs), slice_bytes
        ):
            yield _to_record_batch(compute(batch), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    compute_udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    return with_struct_fields(
        df,
        compute_udf(struct(*(column.alias(name) for name, column in inputs.items()))),
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's iterator of Arrow batches."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each slice produced by ``text_slices``."""
    return map_batches(
        df, lambda batches: map(compute, text_slices(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Shuffle by non-null integer ``keys`` and call ``compute`` with batches of complete groups and their offsets.

    Unlike ``applyInArrow``, this has no per-group overhead, so groups may be tiny. Callers must bound group size.
    The partition count is fixed because a group's size in bytes is a poor estimate of its compute cost.
    """
    keys = list(keys)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, keys):
            yield from compute(batch, _group_offsets(batch, keys))

    n_partitions = get_shuffle_partitions(df.sparkSession)
    return map_batches(
        df.repartition(n_partitions, *keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    group_buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = _group_offsets(batch, keys)[-2]
        continues_group = bool(group_buffer) and batch.select(keys)[:1].equals(
            group_buffer[0].select(keys)[:1]
        )
        if last_group_start or (group_buffer and not continues_group):
            yield pa.concat_batches([*group_buffer, batch[:last_group_start]])
            group_buffer = []
        group_buffer.append(batch[last_group_start:])
    if group_buffer:
        yield pa.concat_batches(group_buffer)


def _group_offsets(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array that has no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and their ``offsets``."""
    return to_binary_array(data, offsets).view(pa.string())


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's items into a single binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * items.itemsize).astype(np.int32)),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists_of(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``items`` and row ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)
