"""Pack documents into training sequences so that similar documents are adjacent.

Each document's hashed token counts are randomly projected to a few dimensions, and the resulting
point is mapped to a Hilbert curve key, which preserves locality. Documents are range-sorted by that
key, concatenated, and split every `length` tokens, so only the last sequence has padding.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointledger.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_indices
from pointledger.llm.batches import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    rebatch_by_bytes,
)
from pointledger.llm.byte_bpe import ByteBpe
from pointledger.llm.frames import with_running_sum
from pointledger.llm.hilbert import hilbert_keys
from pointledger.llm.storage import store

ID_TYPE = np.dtype("<u4")

_FEATURES = 512
_KEY_BITS = 60
_CHUNK_BYTES = 12 << 20
_DOCUMENT_BATCH_SIZE = 128
_TOKENIZED_SCHEMA = (
    "doc_id bigint, lap bigint, curve_key bigint, doc_tokens bigint, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id bigint, lap bigint, curve_key bigint, doc_tokens bigint, "
    "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    eos_id: int = 0,
    dimensions: int = 4,
    lap: Column | None = None,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece of a document in a sequence.

    Each document is encoded as the token ids of its full `text` followed by `eos_id`. A piece has
    `doc_id, lap, curve_key, doc_tokens`, its `start` in the document, its `length`, its
    `sequence_id`, its `offset` in that sequence, and its `ids` as little-endian 32-bit integers.
    Documents are sorted by `lap` before the curve key, which keeps intentional duplicates apart.

    A null or empty text encodes to `eos_id` alone, and a long text spans as many sequences as
    needed. Curve key ties are broken by `doc_id`, nulls first, which avoids skew from identical
    texts and keeps the output deterministic. Duplicate rows are each packed. Empty input produces
    no pieces. Other columns are ignored.
    """
    tokenizer = ByteBpe(tokenizer_file)

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
            ids, counts = tokenizer.encode(chunk["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id)
            counts = counts + 1
            columns = {
                "curve_key": compute_curve_keys(ids, counts, dimensions),
                "doc_tokens": counts,
                "ids": to_binary_array(ids, lengths_to_offsets(counts)),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", "lap")} | columns
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.lit(0) if lap is None else lap).cast("bigint").alias("lap"),
        F.make_valid_utf8("text").alias("text"),
    )
    tokenized = texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA)
    tokenized = store(tokenized.withColumn("row_no", F.monotonically_increasing_id()))

    # Sort only the keys, so the token ids are shuffled just once, in the join with their positions.
    sort_keys = ["lap", "curve_key", "doc_id", "doc_tokens", "row_no"]
    positioned = with_running_sum(
        tokenized.drop("ids"), "position", F.col("doc_tokens"), sort_keys
    )
    positioned = tokenized.join(positioned.select("row_no", "position"), "row_no")
    return positioned.mapInArrow(
        partial(
            _split_at_sequence_boundaries, length=length, id_type=tokenizer.id_type
        ),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces in order into padded sequences: `sequence_id, doc_ids, lengths, ids`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(ids, length * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def compute_curve_keys(
    ids: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key, which depends only on its own token ids.

    The square roots of its hashed token frequencies form a unit vector. Its projection onto a
    Gaussian direction is standard normal, and the logistic function spreads that over the grid.
    """
    features = (mix64(np.arange(int(ids.max()) + 1)) % np.uint64(_FEATURES)).astype(
        np.int64
    )
    directions = np.random.default_rng(0).standard_normal((dimensions, _FEATURES))
    offsets, points = lengths_to_offsets(counts), []
    for start, stop in pairwise(
        [*range(0, len(counts), _DOCUMENT_BATCH_SIZE), len(counts)]
    ):
        sizes = counts[start:stop]
        bins = run_indices(sizes) * _FEATURES + features.take(
            ids[offsets[start] : offsets[stop]]
        )
        feature_counts = np.bincount(bins, minlength=len(sizes) * _FEATURES).reshape(
            -1, _FEATURES
        )
        points.append(
            np.einsum("df,kf->dk", np.sqrt(feature_counts / sizes[:, None]), directions)
        )
    bits = min(_KEY_BITS // dimensions, 30)
    quantiles = 1 / (1 + np.exp(-1.7 * np.concatenate(points)))
    return hilbert_keys((quantiles * ((1 << bits) - 1)).astype(np.int64), bits)


def _split_at_sequence_boundaries(
    batches: Batches, length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, given their global token offset in `position`."""
    for chunk in rebatch_by_bytes(batches, "ids", 2 << 20):
        positions = chunk["position"].to_numpy()
        counts = chunk["doc_tokens"].to_numpy()
        piece_counts = (positions + counts - 1) // length - positions // length + 1
        rows, sequence_ids = run_indices(piece_counts), concat_ranges(
            positions // length, piece_counts
        )
        starts = np.maximum(sequence_ids * length, positions[rows])
        lengths = (
            np.minimum((sequence_ids + 1) * length, (positions + counts)[rows]) - starts
        )
        ids = to_byte_buffer(chunk["ids"])[0].view(id_type).astype(ID_TYPE)
        doc_columns = {
            name: chunk[name].take(rows)
            for name in ("doc_id", "lap", "curve_key", "doc_tokens")
        }
        piece_columns = {
            "start": starts - positions[rows],
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": starts % length,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
        yield pa.record_batch(doc_columns | piece_columns)
