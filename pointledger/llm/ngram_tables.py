"""Sharded n-gram tables: splitting texts into blocks, aggregating by n-gram, and lookups.

Each word is a 64-bit hash and each n-gram is a row of hashes. A table has one Spark row per shard,
holding all of that shard's records. Each block pre-aggregates counts and deduplicates lookups by
n-gram, and the shard key is the whole n-gram, so frequent words do not cause skew.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointledger.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from pointledger.llm.batches import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    rebatch_by_bytes,
    argsort_by_shard,
    to_list_array,
    pack_records,
    packed_schema,
    records,
    pack_by_shard,
    unpack_records,
    from_binary_array,
)
from pointledger.llm.words import word_hashes
from pointledger.operators.frames import union_by_name

# BOUNDARY ends each text and is also the context of its first word. NOTHING pads earlier positions.
BOUNDARY, NOTHING = np.uint64(1), np.uint64(0)

# Statistics stored per n-gram: its count, plus its denominator and backoff weight as a context.
ENTRY_DTYPE = np.dtype([("count", "<i8"), ("total", "<i8"), ("log_backoff", "<f8")])

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, tokens binary"
)
_BLOCK_BYTES = 6 << 20
_CACHE_BYTES = 1 << 18
_KEY, _TOKEN = np.dtype("<u8"), np.dtype("<i4")
_LOOKUP_DTYPE = np.dtype([("key", _KEY)])
_REQUESTER_SCHEMA = "asker bigint"


class NgramEntries:
    """Table entries for the suffixes of a batch of n-grams and for the contexts of those suffixes.

    `fetch(size, keys)` returns the record for each hashed n-gram of that size, or zeros if unseen.
    """

    def __init__(
        self, ngrams: np.ndarray, fetch: Callable[[int, np.ndarray], np.ndarray]
    ):
        self.grams = ngrams
        self._places = {}
        self._records = {}
        for size in range(1, ngrams.shape[1] + 1):
            self._places[size], keys = _distinct_keys(ngrams, size)
            self._records[size] = fetch(size, keys)

    def counts(self, size: int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the count of the `size`-word suffix of each selected n-gram."""
        counts = self._records[size]["count"][self._places[size][0][rows]]
        return np.where(self.grams[rows, -size] == NOTHING, 0, counts)

    def of_context(self, size: int, field: str, rows: np.ndarray) -> np.ndarray:
        """Return an `ENTRY_DTYPE` field for each context (`size`-word suffix minus its last word)."""
        return self._records[size - 1][field][self._places[size - 1][1][rows]]


def layout(size: int, *fields: tuple[str, str]) -> np.dtype:
    return np.dtype([("words", "<u8", (size,)), *fields])


def build_text_blocks(documents: DataFrame) -> DataFrame:
    """Pack whole texts into dictionary-encoded blocks, one row per few megabytes of text."""

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens, lengths in iter_token_chunks(batches):
            indices, vocabulary = pd.factorize(tokens)
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(doc_ids, [len(doc_ids)]),
                    "lengths": to_list_array(lengths, [len(lengths)]),
                    "vocabulary": to_binary_array(vocabulary, [0, len(vocabulary)]),
                    "tokens": to_binary_array(
                        indices.astype(_TOKEN), [0, len(indices)]
                    ),
                }
            )

    blocks = select_id_and_text(documents).mapInArrow(encode, _BLOCK_SCHEMA)
    return blocks.withColumn("shard", F.monotonically_increasing_id())


def extract_block_ngrams(block: pa.Table, size: int) -> np.ndarray:
    tokens = from_binary_array(block["vocabulary"], _KEY).take(
        from_binary_array(block["tokens"], _TOKEN)
    )
    return extract_ngrams(tokens, block["lengths"][0].values.to_numpy(), size)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    columns = F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    return documents.select(*columns).toDF("doc_id", "text")


def iter_token_chunks(
    batches: Batches,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, tokens and per-text token counts for each chunk of a few megabytes."""
    for chunk in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        hashed_batches = [
            word_hashes(batch["text"])
            for batch in rebatch_by_bytes([chunk], "text", _CACHE_BYTES)
        ]
        words, counts = map(np.concatenate, zip(*hashed_batches))
        yield chunk["doc_id"], np.insert(words, np.cumsum(counts), BOUNDARY), counts + 1


def extract_ngrams(tokens: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return the n-gram ending at each token."""
    ngrams = np.empty((len(tokens), size), np.uint64)
    starts = lengths_to_offsets(lengths)[:-1]
    for lag in range(size):
        ngrams[:, -1 - lag] = np.roll(tokens, lag)
        ngrams[concat_ranges(starts, np.clip(lag - 1, 0, lengths)), -1 - lag] = NOTHING
    return ngrams


def sum_by_ngram(words: np.ndarray, **values: np.ndarray) -> np.ndarray:
    """Sum `values` by n-gram, returning one record per distinct row of `words`."""
    codes, _ = pd.factorize(hash_rows(words))
    first_indices = run_offsets(np.maximum.accumulate(codes))[:-1]
    sums = {name: np.bincount(codes, column) for name, column in values.items()}
    fields = [(name, column.dtype.str) for name, column in values.items()]
    return records(
        layout(words.shape[1], *fields), words=words.take(first_indices, axis=0), **sums
    )


def pack_entries(entries: np.ndarray, num_shards: int) -> pa.Table:
    """Pack records by shard, clustering them by first word to reduce the shuffle cost."""
    sort_order = np.argsort(entries["words"][:, 0].astype(np.uint16), kind="stable")
    return pack_by_shard(entries, hash_rows(entries["words"]), num_shards, sort_order)


def unpack_words(table: pa.Table, size: int) -> np.ndarray:
    return from_binary_array(table["words"], layout(size)["words"])


def map_blocks_with_entries(
    blocks: DataFrame,
    tables: Sequence[DataFrame],
    num_shards: int,
    get_ngrams: Callable[[pa.Table], np.ndarray],
    process_block: Callable[[pa.Table, NgramEntries], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `process_block` on each row of `blocks` with the `NgramEntries` of `get_ngrams(block)`.

    `tables` holds the unigrams, bigrams and so on. Only lookup requests and responses are shuffled
    if the tables and blocks are stored bucketed by `shard`, which also serves as the block id.
    """
    dtypes = [
        np.dtype([f for f in ENTRY_DTYPE.descr if f[0] in table.columns])
        for table in tables
    ]

    def lookup_entries(size: int) -> DataFrame:
        dtype = dtypes[size - 1]

        def build_requests(block: pa.Table) -> pa.Table:
            _, keys = _distinct_keys(get_ngrams(block), size)
            requests = pack_by_shard(keys.view(_LOOKUP_DTYPE), keys, num_shards)
            return requests.append_column(
                "asker", pa.repeat(block["shard"][0], len(requests))
            )

        def build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
            key_index = pd.Index(hash_rows(unpack_words(shard, size)))
            values = np.append(unpack_records(shard, dtype), np.zeros(1, dtype))
            entries = values.take(
                key_index.get_indexer(from_binary_array(requests["key"], _KEY))
            )
            packed_cols = pack_records(
                entries, to_byte_buffer(requests["key"])[1] // _KEY.itemsize
            )
            return pa.table(
                {"shard": requests["shard"], **packed_cols, "asker": requests["asker"]}
            )

        requests_df = blocks.groupBy("shard").applyInArrow(
            build_requests, f"{packed_schema(_LOOKUP_DTYPE)}, {_REQUESTER_SCHEMA}"
        )
        cogrouped = requests_df.groupBy("shard").cogroup(
            tables[size - 1].groupBy("shard")
        )
        responses_df = cogrouped.applyInArrow(
            build_responses, f"{packed_schema(dtype)}, {_REQUESTER_SCHEMA}"
        )
        return responses_df.withColumn("gram_size", F.lit(size))

    def process_responses(responses: pa.Table, block: pa.Table) -> pa.Table:
        def fetch(size: int, keys: np.ndarray) -> np.ndarray:
            rows = responses.filter(pc.equal(responses["gram_size"], size)).sort_by(
                "shard"
            )
            entries = np.empty(len(keys), dtypes[size - 1])
            entries.put(
                argsort_by_shard(keys, num_shards)[0],
                unpack_records(rows, entries.dtype),
            )
            return entries

        return process_block(block, NgramEntries(get_ngrams(block), fetch))

    all_responses = union_by_name(map(lookup_entries, range(1, len(tables) + 1)))
    # Create new column references to avoid self-join ambiguity with the earlier use of `blocks`.
    aliased_blocks = blocks.toDF(*blocks.columns)
    return (
        all_responses.groupBy("asker")
        .cogroup(aliased_blocks.groupBy("shard"))
        .applyInArrow(process_responses, schema)
    )


def _distinct_keys(
    ngrams: np.ndarray, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Deduplicate the `size`-word suffix and context hashes, returning inverse indices and keys.

    In contiguous text, nearly every context equals the previous n-gram's suffix and reuses its index.
    """
    suffixes = hash_rows(ngrams[:, -size:])
    if size == ngrams.shape[1]:
        codes, keys = pd.factorize(suffixes)
        return [codes], keys
    contexts = hash_rows(ngrams[:, -size - 1 : -1])
    unmatched_rows = np.flatnonzero(contexts != np.roll(suffixes, 1))
    codes, keys = pd.factorize(
        np.append(suffixes, contexts[unmatched_rows]), size_hint=len(ngrams) // 4
    )
    context_codes = np.roll(codes[: len(ngrams)], 1)
    context_codes[unmatched_rows] = codes[len(ngrams) :]
    return [codes[: len(ngrams)], context_codes], keys
