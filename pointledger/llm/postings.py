"""Compact encoding of postings (positions in documents) to reduce shuffle size.

A record has a hash as its first field, `row_no` as its second, and then small non-negative
integers. As in a posting list, row numbers are delta-encoded and integers are stored as varints.
Built-in shuffle compression becomes less effective as the shard count grows, since the records of
one document are no longer adjacent.
"""

import numpy as np
import pyarrow as pa

from pointledger.llm.arrays import lengths_to_offsets, run_offsets
from pointledger.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    argsort_by_shard,
    records,
)

# Each varint byte has seven payload bits and a continuation bit that is set if more bytes follow.
_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 1 << _PAYLOAD_BITS


def pack_postings(postings: np.ndarray, hashes: np.ndarray, shards: int) -> pa.Table:
    """Partition `postings` by hash and encode each shard as one row of `packed_schema`."""
    key, _, *value_fields = postings.dtype.names
    row_order = np.argsort(postings["row_no"], kind="stable")
    shard_order, shard_ids = argsort_by_shard(hashes[row_order], shards)
    sorted_postings = postings.take(row_order[shard_order])
    offsets = run_offsets(shard_ids)
    shard_starts = offsets[:-1]
    deltas = np.diff(sorted_postings["row_no"], prepend=0)
    deltas[shard_starts] = sorted_postings["row_no"][shard_starts]
    columns = {
        "shard": shard_ids[shard_starts],
        key: to_binary_array(sorted_postings[key], offsets),
    }
    columns["row_no"] = _encode_varints(deltas, offsets)
    return pa.table(
        columns
        | {
            name: _encode_varints(sorted_postings[name], offsets)
            for name in value_fields
        }
    )


def unpack_postings(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decode all records from rows produced by `pack_postings`."""
    key, *varint_fields = dtype.names
    keys, offsets = to_byte_buffer(packed[key])
    offsets = offsets // dtype[key].itemsize
    fields = {name: _decode_varints(packed[name]) for name in varint_fields}
    prefix_sums = lengths_to_offsets(fields["row_no"])
    fields["row_no"] = prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
    return records(dtype, **fields, **{key: keys.view(dtype[key])})


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative `values` as varints, with one binary value per range in `offsets`."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(
        _PAYLOAD_BITS, int(values.max(initial=0)).bit_length(), _PAYLOAD_BITS
    ):
        sizes += values >= 1 << bits
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = (
            values.astype(np.uint8) | has_more.view(np.uint8) << _PAYLOAD_BITS
        )
        values = values[has_more] >> _PAYLOAD_BITS
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    data = to_byte_buffer(encoded)[0]
    end_positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[end_positions].astype(np.int64)
    sizes = np.diff(end_positions, prepend=-1)
    for bytes_read in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > bytes_read)
        values[pending] = (
            values[pending] << _PAYLOAD_BITS
            | data[end_positions[pending] - bytes_read] - _CONTINUATION_BIT
        )
    return values
