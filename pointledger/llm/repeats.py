"""Exact substring deduplication across documents, using merged Burrows-Wheeler transforms (BWT).

`anchors` partitions passages into cells so that identical windows always share a cell. Each task
splits its cells into shards, computes the BWT of each shard, and merges the transforms. Intervals
of merged rows whose common prefix covers a full window are the duplicate substrings. In each
interval, only the document with the smallest id keeps its bytes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointledger.llm import bwt
from pointledger.llm.anchors import find_candidate_passages
from pointledger.llm.arrays import (
    lengths_to_offsets,
    reduce_over_runs,
    concat_ranges,
    run_offsets,
)
from pointledger.llm.batches import (
    Batches,
    to_byte_buffer,
    rebatch_by_bytes,
    to_list_array,
    to_struct_array,
    rebatch_by_key,
)
from pointledger.llm.frames import repartition_and_sort, total, unnest_row, nest_row
from pointledger.llm.storage import ScratchSpace, store
from pointledger.operators.frames import look_up, union_by_name
from pointledger.session import get_parallelism

_LAST = np.iinfo(np.int64).max
# Sized so that a shard sorts in three steps and a merge fits in the CPU cache.
_SHARD_BYTES = 28 << 10
_MERGE_BYTES = 56 << 10
# Each shuffled window takes over 100 bytes, so a wave (one shuffle pass) covers only a small
# fraction of the corpus.
_WAVES_PER_CORPUS = 512
_LEAST_WAVE_BYTES = 1 << 19
_SPANS = "array<struct<start: bigint, stop: bigint>>"
_SPAN_LISTS = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_PASSAGES = (
    "row_no bigint, rank bigint, start int, length int, cell bigint, passage binary"
)
_VERDICTS = f"cell bigint, digest binary, first_rank bigint, spans {_SPANS}"


def find_repeats(
    documents: DataFrame, window: int = 50, cell_bytes: int = 1 << 20
) -> DataFrame:
    """Add `spans` and `kept` to rows with a `doc_id` and a `text`, which is read as UTF-8 bytes.

    `spans` are the maximal `start, stop` byte ranges covered by substrings of `window` bytes that
    also occur in a document with a smaller id. `kept` holds the remaining bytes. Substrings are
    matched against the original input and never cross document boundaries. A cell with more than
    `cell_bytes` of distinct passages is repartitioned by window, which does not affect the result.

    A null text is treated as empty, a text shorter than the window is kept in full, and long texts
    are not truncated. Rows with the same id, such as duplicate rows, are not deduplicated against
    each other. Null ids sort last. Empty input produces empty output. Other columns pass through
    unless their name collides with an output column.
    """
    with_spans = _with_repeat_spans(documents, window, cell_bytes)
    output_columns = {
        "spans": F.coalesce("spans", F.array().cast(_SPANS)),
        "kept": F.coalesce(_bytes_outside_spans(), _text_bytes()),
    }
    return unnest_row(with_spans.withColumns(output_columns), *output_columns)


def remove_repeats(
    documents: DataFrame, window: int = 50, cell_bytes: int = 1 << 20
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, dropping fully duplicated documents.

    Partially removed UTF-8 characters are dropped too, and `n_chars` is updated if present.
    Documents without duplicate spans, including null texts, and all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def decode_valid_utf8(retained_bytes: pa.Array) -> pa.Array:
        texts = (
            text and text.decode(errors="ignore") for text in retained_bytes.to_pylist()
        )
        return pa.array(texts, pa.string())

    with_spans = _with_repeat_spans(documents, window, cell_bytes)
    first_span = F.get("spans", 0)
    with_spans = with_spans.filter(
        ~(first_span["stop"] - first_span["start"]).eqNullSafe(F.col("n_bytes"))
    )
    row = F.col("row").withField("text", F.col("left"))
    if "n_chars" in documents.columns:
        length = F.char_length("left").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", length)
    row = F.when(first_span.isNotNull(), row).otherwise(F.col("row"))
    with_spans = with_spans.withColumn(
        "left", decode_valid_utf8(_bytes_outside_spans())
    )
    return unnest_row(with_spans.select(row.alias("row")))


def _text_bytes() -> Column:
    return F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")


def _with_repeat_spans(documents: DataFrame, window: int, cell_bytes: int) -> DataFrame:
    """Return `row, n_bytes, spans`, where `spans` is null if a document has nothing to remove."""
    text = _text_bytes()
    rank = F.coalesce(F.col("row.doc_id").cast("bigint"), F.lit(_LAST))
    indexed = nest_row(documents, row_no=F.monotonically_increasing_id())
    indexed = store(indexed.withColumn("n_bytes", F.octet_length(text)))
    texts = indexed.select("row_no", "n_bytes", rank.alias("rank"), text.alias("text"))
    wave_bytes = max(_LEAST_WAVE_BYTES, total(texts, "n_bytes") // _WAVES_PER_CORPUS)
    with ScratchSpace(documents.sparkSession) as scratch:
        candidates = find_candidate_passages(texts, window).groupBy("row_no")
        candidates = candidates.agg(
            F.collect_list(F.struct("start", "length", "cell")).alias("places")
        )
        passages = texts.join(scratch.store(candidates), "row_no").mapInArrow(
            _extract_passages, _PASSAGES
        )
        passages = scratch.store(
            passages.withColumn("digest", F.unhex(F.sha2("passage", 256)))
        )
        passage_repeats = _find_passage_repeats(
            passages, window, cell_bytes, wave_bytes, scratch
        )
        spans = store(_merge_spans_by_row(passages, passage_repeats))
    return indexed.join(spans, "row_no", "left")


def _extract_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, "text", 4 << 20):
        candidates, rows = (
            chunk["places"].flatten(),
            chunk["places"].value_parent_indices(),
        )
        texts = chunk["text"].to_pylist()
        bounds = zip(
            rows.tolist(),
            candidates.field("start").tolist(),
            candidates.field("length").tolist(),
        )
        passages = [texts[row][start : start + length] for row, start, length in bounds]
        columns = {name: chunk[name].take(rows) for name in ("row_no", "rank")}
        columns |= {
            name: candidates.field(name) for name in ("start", "length", "cell")
        }
        yield pa.record_batch(columns | {"passage": pa.array(passages, pa.binary())})


def _find_passage_repeats(
    passages: DataFrame,
    window: int,
    cell_bytes: int,
    wave_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find each distinct passage's first document and the spans to remove from that occurrence."""
    distinct = passages.groupBy("cell", "digest", "length", "passage")
    distinct = scratch.store(distinct.agg(F.min("rank").alias("first_rank")))
    cell_sizes = distinct.groupBy("cell").agg(F.sum("length").alias("bytes"))
    large_cells = scratch.store(cell_sizes.filter(F.col("bytes") > cell_bytes))
    small_cells = repartition_and_sort(
        distinct.join(large_cells, "cell", "anti"), "cell"
    )
    repeats = small_cells.mapInArrow(
        partial(_find_repeats_in_cells, window=window), _VERDICTS
    )
    num_waves = math.ceil(total(large_cells, "bytes") / wave_bytes)
    if not num_waves:
        return repeats
    waves_per_cell = large_cells.select(
        "cell", F.ceil(F.col("bytes") / wave_bytes).alias("turns")
    )
    return repeats.unionByName(
        _find_repeats_in_large_cells(
            distinct.join(waves_per_cell, "cell"), window, num_waves, scratch
        )
    )


def _find_repeats_in_cells(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans, several cells per merge. Single-passage cells need no comparison."""
    for batch in rebatch_by_key(batches, "cell"):
        sizes = np.diff(run_offsets(batch["cell"].to_numpy()))
        singletons, candidates = (
            batch.filter(np.repeat(mask, sizes)) for mask in (sizes == 1, sizes > 1)
        )
        starts = to_byte_buffer(candidates["passage"])[1][:-1]
        cell_starts = reduce_over_runs(
            np.minimum, starts, lengths_to_offsets(sizes[sizes > 1])
        )
        merge_ranges = pairwise(run_offsets(cell_starts // _MERGE_BYTES))
        spans = [
            _find_duplicate_spans(candidates[start:stop], window)
            for start, stop in merge_ranges
        ]
        spans = pa.concat_arrays([*spans, pa.nulls(len(singletons), _SPAN_LISTS)])
        keys = pa.concat_batches([candidates, singletons]).select(
            ["cell", "digest", "first_rank"]
        )
        yield keys.append_column("spans", spans)


def _find_duplicate_spans(passages: pa.RecordBatch, window: int) -> pa.Array:
    """Return the spans of each passage whose windows also occur in a passage of smaller rank."""
    data, offsets = to_byte_buffer(passages["passage"])
    shard_offsets = offsets[run_offsets(offsets[:-1] // _SHARD_BYTES)]
    transforms, rotation_starts = zip(
        *(bwt.transform(data[lo:hi], window) for lo, hi in pairwise(shard_offsets))
    )
    merge_order, lcp = bwt.merge_transforms(transforms, window)
    positions = np.concatenate(
        [starts + offset for starts, offset in zip(rotation_starts, shard_offsets)]
    )[merge_order]

    # A rotation that runs past the end of its passage is not a valid window, so it counts as
    # neither a first occurrence nor a duplicate.
    lengths = np.diff(offsets)
    is_window = (concat_ranges(window, lengths) <= np.repeat(lengths, lengths))[
        positions
    ]
    ranks = np.repeat(passages["first_rank"].to_numpy(), lengths)[positions]
    intervals = bwt.find_repeated_intervals(lcp, window)
    min_ranks = reduce_over_runs(
        np.minimum, np.where(is_window, ranks, _LAST), intervals
    )
    dup_starts = np.sort(positions[is_window & (ranks > min_ranks)])

    passage_indices = np.searchsorted(offsets, dup_starts, side="right") - 1
    runs = run_offsets(passage_indices, dup_starts - np.arange(len(dup_starts)))
    dup_starts -= offsets[passage_indices]
    spans = to_struct_array(
        start=dup_starts[runs[:-1]], stop=dup_starts[runs[1:] - 1] + window
    )
    return to_list_array(
        spans, np.bincount(passage_indices[runs[:-1]], minlength=len(lengths))
    )


def _find_repeats_in_large_cells(
    passages: DataFrame, window: int, num_waves: int, scratch: ScratchSpace
) -> DataFrame:
    """Find duplicate spans in cells too large for one task by shuffling on the window bytes.

    Exploded windows are much larger than their source text, so they are processed in waves. Each
    wave frees its shuffle files before the next one starts.
    """
    repartitioned = passages.repartition(
        get_parallelism(passages.sparkSession), "digest"
    )
    indexed = scratch.store(
        repartitioned.withColumn("passage_no", F.monotonically_increasing_id())
    )
    duplicates = union_by_name(
        scratch.store(_find_duplicate_window_starts(indexed, window, wave, num_waves))
        for wave in range(num_waves)
    )
    sorted_starts = F.sort_array(F.flatten(F.collect_list("starts")))
    duplicates = duplicates.groupBy("passage_no").agg(sorted_starts.alias("starts"))

    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            "starts", lambda pos, i: ~F.get("starts", i + step).eqNullSafe(pos + step)
        )

    spans = F.zip_with(
        find_run_boundaries(-1),
        find_run_boundaries(1),
        lambda first, last: F.struct(first, last + window),
    ).cast(_SPANS)
    passage_repeats = indexed.join(duplicates, "passage_no", "left")
    return passage_repeats.select("cell", "digest", "first_rank", spans.alias("spans"))


def _find_duplicate_window_starts(
    passages: DataFrame, window: int, wave: int, num_waves: int
) -> DataFrame:
    """Return the `starts` of the duplicate windows in one wave, per passage.

    Each cell's windows are hash-partitioned across `turns` waves.
    """
    bucket = F.pmod(wave - F.hash("cell").cast("bigint"), num_waves)
    starts = F.sequence(F.lit(0), F.col("length") - window)
    windows = (
        passages.filter(bucket < F.col("turns"))
        .withColumn("start", F.explode(starts))
        .withColumn("passage", F.substring("passage", F.col("start") + 1, window))
        .filter(F.pmod(F.xxhash64("passage"), F.col("turns")) == bucket)
    )
    min_ranks = windows.groupBy("passage").agg(F.min("first_rank").alias("smallest"))
    duplicates = look_up(windows, min_ranks, ["passage"]).filter(
        F.col("first_rank") > F.col("smallest")
    )
    return duplicates.groupBy("passage_no").agg(F.collect_list("start").alias("starts"))


def _merge_spans_by_row(passages: DataFrame, passage_repeats: DataFrame) -> DataFrame:
    """Collect the spans to remove from each row, merging overlapping or adjacent spans.

    A passage that already occurs in an earlier document is removed in full.
    """
    full_span = F.array(F.struct(F.lit(0), "length")).cast(_SPANS)
    dup_spans = F.when(F.col("rank") > F.col("first_rank"), full_span).otherwise(
        F.col("spans")
    )
    spans = passages.join(passage_repeats, ["cell", "digest"]).withColumn(
        "lost", F.explode(dup_spans)
    )
    spans = spans.select(
        "row_no",
        *(
            (F.col("start") + F.col("lost")[bound]).alias(bound)
            for bound in ("start", "stop")
        ),
    )
    row_window = Window.partitionBy("row_no").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("opens").over(row_window))
        .groupBy("row_no", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("row_no")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _bytes_outside_spans() -> Column:
    """Return the text bytes outside `spans`.

    Documents with null `spans` return null, and their text is not sent to the Python worker.
    """

    def remove_spans(text: bytes, doc_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in doc_spans for bound in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), doc_spans.as_py()) for text, doc_spans in zip(texts, spans)
        )
        return pa.array(
            [text and remove_spans(text, doc_spans) for text, doc_spans in pairs],
            pa.binary(),
        )

    return remove_spans_udf(F.when(F.col("spans").isNotNull(), _text_bytes()), "spans")
