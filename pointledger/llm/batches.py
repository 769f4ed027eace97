"""Helpers for resizing Arrow batches within a task and converting their data to and from NumPy."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pointledger.llm.arrays import lengths_to_offsets, run_offsets

Batches = Iterable[pa.RecordBatch]

# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
_ROW_BYTES = 64


def rebatch_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to `max_bytes` of `column` per batch, exceeding that by at most one value."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield _concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield _concat_batches(pending)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by the integer column `key` so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        if last_key_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield _concat_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
        pending.append(batch.slice(last_key_start))
    if pending:
        yield _concat_batches(pending)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column, max_bytes: int
) -> Column:
    """Apply `func` to size-bounded batches of `text` in an Arrow UDF. Nulls become empty strings."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes(
            pa.table({"text": texts}).to_batches(), "text", max_bytes
        )
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return apply_in_batches(F.coalesce(text.cast("string"), F.lit("")))


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and offsets of a string or binary array. Nulls count as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray | list[int]) -> pa.Array:
    """Build an Arrow binary array in which each entry holds the raw bytes of one run of `values`."""
    byte_offsets = pa.array(
        np.asarray(offsets) * values.itemsize * math.prod(values.shape[1:]), pa.int32()
    )
    data = pa.py_buffer(values.ravel().view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(byte_offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def argsort_by_shard(
    hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort 64-bit hashes by shard, and the sorted shard ids."""
    shard_ids = (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    shard_ids = shard_ids.astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order].astype(np.int64)


def packed_schema(dtype: np.dtype) -> str:
    """Return the DDL schema for packed records: a shard id and one binary column per field."""
    return ", ".join(["shard bigint", *(f"{name} binary" for name in dtype.names)])


def pack_by_shard(
    records: np.ndarray,
    hashes: np.ndarray,
    n_shards: int,
    order: np.ndarray | None = None,
) -> pa.Table:
    """Hash-partition `records` and pack each shard into one row matching `packed_schema`.

    Within a row, records follow `order` if given and their input order otherwise. There is about
    one record per word, so packing avoids Spark's per-row overhead.
    """
    indices, shard_ids = argsort_by_shard(
        hashes if order is None else hashes[order], n_shards
    )
    sorted_records = records.take(indices if order is None else order[indices])
    offsets = run_offsets(shard_ids)
    return pa.table(
        {"shard": shard_ids[offsets[:-1]]} | pack_records(sorted_records, offsets)
    )


def pack_records(records: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Serialize runs of records in a columnar layout, which compresses well."""
    return {
        name: to_binary_array(records[name], offsets) for name in records.dtype.names
    }


def unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all packed records in `table` into a structured array."""
    return records(
        dtype,
        **{name: from_binary_array(table[name], dtype[name]) for name in dtype.names},
    )


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields."""
    result = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        result[name] = fields[name]
    return result


def from_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Decode the output of `to_binary_array` into a single NumPy array."""
    return to_byte_buffer(values)[0].view(dtype.base).reshape(-1, *dtype.shape)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
