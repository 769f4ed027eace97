"""Find candidate duplicate passages in a corpus and assign each to a cell (comparison bucket).

Every sliding window of a text has an anchor: the hash of a substring of about three fifths of its
length, selected only by the window's bytes (a mod-minimizer; Groot Koerkamp and Pibiri, 2024).
Equal windows have equal anchors, so a window whose anchor occurs in no other document is unique.
All other windows are routed to the cell of their anchor's first occurrence. There are no false
negatives, and since adjacent anchors tend to have adjacent first occurrences, duplicated text is
shuffled as long passages rather than as individual windows.

Any consistent mapping from anchor to cell is valid. To avoid skew, hot anchors are detected by
sampling and assigned a cell up front, so their occurrences are never shuffled to a single task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointledger.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    reduce_over_runs,
    concat_ranges,
    run_indices,
    run_offsets,
)
from pointledger.llm.batches import (
    Batches,
    to_byte_buffer,
    rebatch_by_bytes,
    packed_schema,
    records,
)
from pointledger.llm.frames import shard_count, total
from pointledger.llm.postings import pack_postings, unpack_postings
from pointledger.llm.storage import store

# Each record is a run of consecutive windows from byte `start` of a document, with its anchor or cell.
# An anchor is identified by its shard plus 32 hash bits; a collision only adds a candidate.
# Cells with colliding ids are checked together.
_WINDOWS = [("row_no", "<i8"), ("start", "<i4"), ("windows", "<i4")]
_ANCHORED = np.dtype([("anchor", "<i4"), *_WINDOWS])
_ROUTED = np.dtype([("cell", "<i4"), *_WINDOWS])

_CHUNK_BYTES = 8 << 20
_CACHE_BYTES = 1 << 16
_PLACE_MASK = (1 << 32) - 1
_TEXT_BYTES_PER_SHARD = 8 << 20
_CELL_SPAN = 1024
_PASSAGE_WINDOWS = 2048

_LEAST_SAMPLING_STEP = 20
_MOST_SAMPLED_BYTES = 4 << 30
_HOT_FROM = 8
_MOST_HOT_ANCHORS = 100_000


def find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return candidate passages (`row_no, start, length, cell`) for `texts` (`row_no, text, n_bytes`).

    Any two equal windows from different rows are covered by passages in the same cell.
    """
    n_bytes = total(texts, "n_bytes")
    n_shards = shard_count(texts.sparkSession, n_bytes, _TEXT_BYTES_PER_SHARD)
    hot_anchors, hot_cells = _hot_anchors(texts, n_bytes, window)

    def shard_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
        hot_index = pd.Index(hot_anchors)
        for anchor_runs, hashes in _iter_anchor_chunks(batches, window):
            is_hot = hot_index.get_indexer(anchor_runs["anchor"]) >= 0
            hashes[is_hot] = mix64(anchor_runs["row_no"][is_hot])
            yield from pack_postings(anchor_runs, hashes, n_shards).to_batches()

    def shard_by_document(shard: pa.Table) -> pa.Table:
        anchor_runs = unpack_postings(shard, _ANCHORED)
        hot_indices = pd.Index(hot_anchors).get_indexer(anchor_runs["anchor"])
        hot_runs = _assign_cells(
            anchor_runs[hot_indices >= 0], hot_cells[hot_indices[hot_indices >= 0]]
        )
        routed = np.concatenate(
            [
                hot_runs,
                _assign_cells(*_find_shared_anchors(anchor_runs[hot_indices < 0])),
            ]
        )
        return pack_postings(routed, mix64(routed["row_no"]), n_shards)

    def build_passages(shard: pa.Table) -> pa.Table:
        return _merge_adjacent_windows(unpack_postings(shard, _ROUTED), window)

    return (
        texts.select("row_no", "text")
        .mapInArrow(shard_by_anchor, packed_schema(_ANCHORED))
        .groupBy("shard")
        .applyInArrow(shard_by_document, packed_schema(_ROUTED))
        .groupBy("shard")
        .applyInArrow(
            build_passages, "row_no bigint, start int, length int, cell bigint"
        )
    )


def _hot_anchors(
    texts: DataFrame, n_bytes: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent anchors in a sample, up to `_MOST_HOT_ANCHORS`, and their cells."""

    def extract_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for anchor_runs, _ in _iter_anchor_chunks(batches, window):
            yield pa.record_batch(
                {name: anchor_runs[name] for name in ("anchor", "row_no", "start")}
            )

    sampling_step = max(_LEAST_SAMPLING_STEP, n_bytes // _MOST_SAMPLED_BYTES)
    hot_df = (
        texts.where(F.pmod(F.xxhash64("row_no"), sampling_step) == 0)
        .mapInArrow(extract_anchors, "anchor int, row_no bigint, start int")
        .groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("row_no"), F.min_by("start", "row_no"))
        .where(F.col("n") >= _HOT_FROM)
        .orderBy(F.desc("n"))
        .limit(_MOST_HOT_ANCHORS)
    )
    anchors, _, rows, starts = (
        column.to_numpy() for column in store(hot_df).toArrow().columns
    )
    return anchors, _compute_cell_id(rows, starts)


def _iter_anchor_chunks(
    batches: Batches, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
        results = [
            _compute_anchor_runs(batch, window)
            for batch in rebatch_by_bytes([chunk], "text", _CACHE_BYTES)
        ]
        yield tuple(map(np.concatenate, zip(*results)))


def _compute_anchor_runs(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per run of windows with the same anchor, along with the anchor hashes."""
    data, offsets = to_byte_buffer(batch["text"])
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for pos in range(0, len(data) - window + 1, _CACHE_BYTES):
        minimizers = _compute_minimizers(
            data[pos : pos + _CACHE_BYTES + window - 1], window
        )
        doc_starts = offsets[(pos <= offsets) & (offsets < pos + len(minimizers))] - pos
        boundaries = np.sort(
            np.concatenate([run_offsets(minimizers)[:-1], doc_starts]), kind="stable"
        )
        run_starts.append(boundaries + pos)
        anchors.append(minimizers[boundaries])

    starts = np.concatenate(run_starts)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    n_windows = (
        np.minimum(np.append(starts, len(data))[1:], offsets[rows + 1] - window + 1)
        - starts
    )
    in_bounds = n_windows > 0
    hashes = mix64(np.concatenate(anchors)[in_bounds])
    rows = rows[in_bounds]
    anchor_runs = records(
        _ANCHORED,
        anchor=hashes,
        row_no=batch["row_no"].to_numpy()[rows],
        start=starts[in_bounds] - offsets[rows],
        windows=n_windows[in_bounds],
    )
    return anchor_runs, hashes


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor (mod-minimizer) of every window.

    The anchor's offset is the position of the window's smallest short seed, modulo the number of
    possible offsets. The anchor thus advances in whole strides while that seed remains the minimum.
    """

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * GOLDEN_RATIO
        mixed ^= mixed >> np.uint64(29)
        mixed += right
        mixed *= GOLDEN_RATIO
        return mixed

    stride = max(1, 3 * window // 7)
    seed_len = max(1, window - 2 * stride + 1)
    seed_hashes = _sliding_reduce(combine_hashes, data.astype(np.uint64), seed_len)
    positions = np.arange(len(seed_hashes))
    keys = seed_hashes.view(np.int64) & ~_PLACE_MASK | positions
    min_positions = (
        _sliding_reduce(np.minimum, keys, window - seed_len + 1) & _PLACE_MASK
    )
    starts = positions[: len(min_positions)]
    offsets = (np.arange(window) % stride).take(min_positions - starts)
    return _sliding_reduce(
        combine_hashes, seed_hashes, window - stride + 1, covered=seed_len
    ).take(starts + offsets)


def _sliding_reduce(
    combine: Callable, values: np.ndarray, width: int, covered: int = 1
) -> np.ndarray:
    """Reduce over sliding windows of `width` by repeatedly combining two spans, which may overlap.

    Each input value already spans `covered` positions.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_shared_anchors(anchor_runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return records whose anchor is in multiple documents, and the cell of its first occurrence."""
    keys = np.sort(
        anchor_runs["anchor"].astype(np.int64) << 31 | np.arange(len(anchor_runs))
    )
    counts = np.diff(run_offsets(keys >> 31))
    repeated = anchor_runs.take(keys[np.repeat(counts > 1, counts)] & (1 << 31) - 1)
    offsets = run_offsets(repeated["anchor"])
    rows = repeated["row_no"]
    first_row = reduce_over_runs(np.minimum, rows, offsets)
    starts = np.where(rows == first_row, repeated["start"], np.iinfo(np.int32).max)
    cells = _compute_cell_id(first_row, reduce_over_runs(np.minimum, starts, offsets))
    is_shared = reduce_over_runs(np.maximum, rows, offsets) != first_row
    return repeated[is_shared], cells[is_shared]


def _compute_cell_id(row_no: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix64(row_no).astype(np.int32) + start // _CELL_SPAN


def _assign_cells(anchor_runs: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return records(
        _ROUTED, cell=cells, **{name: anchor_runs[name] for name, _ in _WINDOWS}
    )


def _merge_adjacent_windows(routed: np.ndarray, window: int) -> pa.Table:
    """Merge adjacent windows in the same cell into passages of bounded length."""
    routed = routed.take(np.lexsort((routed["start"], routed["row_no"])))
    starts = routed["start"]
    stops = routed["start"] + routed["windows"]
    island_ids = np.cumsum(starts != np.roll(stops, 1))
    offsets = run_offsets(routed["row_no"], routed["cell"], island_ids)
    first_indices = offsets[:-1]
    run_stops = stops[offsets[1:] - 1]

    n_passages = (run_stops - starts[first_indices] - 1) // _PASSAGE_WINDOWS + 1
    run_ids = run_indices(n_passages)
    passage_starts = (
        starts[first_indices][run_ids] + concat_ranges(0, n_passages) * _PASSAGE_WINDOWS
    )
    n_windows = np.minimum(run_stops[run_ids] - passage_starts, _PASSAGE_WINDOWS)
    return pa.table(
        {
            "row_no": routed["row_no"][first_indices][run_ids],
            "start": passage_starts.astype(np.int32),
            "length": (n_windows + window - 1).astype(np.int32),
            "cell": routed["cell"][first_indices][run_ids].astype(np.int64),
        }
    )
