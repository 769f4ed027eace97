"""An n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

    P(w | h) = d(c(h w)) c(h w) / total(h)    if h w was seen,
             = backoff(h) P(w | h')           otherwise, where h' is h without its first word.

Each backoff weight redistributes exactly the discounted probability mass to the unseen words, so
every context's probabilities sum to 1 over the vocabulary plus one out-of-vocabulary class. If all
of a context's counts are too high to be discounted, its total is incremented to reserve some mass.
No n-grams are pruned.

Tokens are the words of a text, with A-Z lower-cased, followed by an end-of-text token.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.llm import ngram_tables as ngrams
from pointledger.llm.arrays import run_sums
from pointledger.llm.batches import (
    Batches,
    packed_schema,
    records,
    unpack_records,
    from_binary_array,
)
from pointledger.llm.frames import shard_count, total
from pointledger.llm.storage import (
    ScratchSpace,
    bucket_count,
    read_bucketed,
    store,
    write_bucketed,
)
from pointledger.operators.frames import create_local_df
from pointledger.session import new_scratch_path

# Additive smoothing constant for the unigram baseline that `score_documents` reports.
BASELINE_PRIOR = 0.1

_TRAINING_BYTES_PER_SHARD = 4 << 20
_SCORED_TOKENS_PER_SHARD = 400_000
_COUNT = ("count", "<i8")
_MASSES = (("freed", "<f8"), ("lower", "<f8"))
_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """Model metadata and the folder that contains its tables `1-grams`, `2-grams` and so on.

    `discounts[n - 1][c]` is the fraction of count c that an n-gram keeps; the last entry applies to
    all higher counts. `unigram_total` and `unknown_probability` describe the empty context.
    """

    folder: str
    shards: int
    buckets: int
    tokens: int
    vocabulary: int
    unigram_total: int
    unknown_probability: float
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        metadata = json.loads(spark.read.parquet(f"{folder}/figures").first()[0])
        return replace(cls(**metadata), folder=folder)

    def table(self, spark: SparkSession, size: int) -> DataFrame:
        schema = packed_schema(self.layout(size))
        return read_bucketed(
            spark, f"{self.folder}/{size}-grams", schema, "shard", self.buckets
        )

    def layout(self, size: int) -> np.dtype:
        """Return a table's dtype. Highest-order n-grams are never contexts, so have only a count."""
        return ngrams.layout(
            size, *([_COUNT] if size == self.order else ngrams.ENTRY_DTYPE.descr)
        )

    def discounted(self, counts: np.ndarray, size: int) -> np.ndarray:
        return counts * np.take(self.discounts[size - 1], counts, mode="clip")

    def log_probabilities(self, entries: ngrams.NgramEntries) -> np.ndarray:
        """Return the log10 probability of each n-gram's last word given the preceding words."""
        n_rows, size = entries.grams.shape
        return self._back_off(entries, size, np.arange(n_rows))

    def _back_off(
        self, entries: ngrams.NgramEntries, size: int, row_indices: np.ndarray
    ) -> np.ndarray:
        counts = entries.counts(size, row_indices)
        is_seen = counts > 0
        if size == 1:
            totals = self.unigram_total
            backoff_log_probs = math.log10(self.unknown_probability)
        else:
            totals = entries.of_context(size, "total", row_indices[is_seen])
            log_weights = entries.of_context(size, "log_backoff", row_indices[~is_seen])
            backoff_log_probs = log_weights + self._back_off(
                entries, size - 1, row_indices[~is_seen]
            )
        log_probs = np.empty(len(row_indices))
        log_probs[is_seen] = np.log10(self.discounted(counts[is_seen], size) / totals)
        log_probs[~is_seen] = backoff_log_probs
        return log_probs


def train_katz(
    documents: DataFrame,
    order: int = 2,
    max_discounted_count: int = 5,
    folder: str | None = None,
    scored_bytes: int = 0,
) -> KatzModel:
    """Count all n-grams of `text` up to `order` and write the model to a new `folder`.

    Counts above `max_discounted_count` are not discounted. If the model will score far more text
    than it is trained on, set `scored_bytes` so it has enough shards to do so in few passes.

    A null text is treated as empty and yields only the end-of-text token. Long texts are not
    truncated, and duplicate rows are counted each time. With empty input, every token is unknown
    and has probability 1. Columns other than `text` are ignored.
    """
    spark = documents.sparkSession
    folder = folder or new_scratch_path(spark)
    buckets = bucket_count(spark)
    texts = ngrams.select_id_and_text(
        documents.select(F.lit(0).alias("doc_id"), "text")
    )
    n_bytes = max(total(texts, F.octet_length("text")), scored_bytes)
    shards = shard_count(spark, n_bytes, _TRAINING_BYTES_PER_SHARD)
    with ScratchSpace(spark) as scratch:
        counts = {}
        for size in range(order, 0, -1):
            if size == order:
                partial_counts, output_path = (
                    _count_ngrams_per_block(texts, size, shards),
                    f"{folder}/{size}-grams",
                )
            else:
                partial_counts = _sum_by_suffix(
                    counts[size + 1], size + 1, size, shards
                )
                output_path = scratch.new_folder()
            merged_counts = _sum_by_suffix(partial_counts, size, size, shards)
            counts[size] = write_bucketed(merged_counts, output_path, "shard", buckets)

        spectra = [
            _compute_frequency_spectrum(counts[size], size, max_discounted_count + 1)
            for size in sorted(counts)
        ]
        discounts = [good_turing_discounts(spectrum) for _, _, spectrum in spectra]
        n_tokens, vocab_size, spectrum = spectra[0]
        reserved_mass = sum(
            spectrum[count] * count * (1 - discount)
            for count, discount in enumerate(discounts[0])
        )
        pseudocount = int(reserved_mass == 0)
        unigram_stats = n_tokens + pseudocount, (reserved_mass + pseudocount) / (
            n_tokens + pseudocount
        )
        model = KatzModel(
            folder, shards, buckets, n_tokens, vocab_size, *unigram_stats, discounts
        )

        for size in range(1, order):
            backoff_table = _with_backoff(model, size, counts[size], counts[size + 1])
            write_bucketed(backoff_table, f"{folder}/{size}-grams", "shard", buckets)
    store(
        create_local_df(spark, [(json.dumps(asdict(model)),)], "json string"),
        f"{folder}/figures",
    )
    return model


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return `doc_id, n_tokens, n_known, base_score, score` for the full `text` of every row.

    `score` is the text's log10 probability under the model, `base_score` is that under the
    baseline, and `n_known` counts the tokens seen in training. The corpus is scored in enough
    passes to bound the number of lookups per model shard; the model itself is never shuffled.

    A null text is treated as empty and has only the end-of-text token. Null and duplicate ids are
    preserved, one result per row. Empty input gives empty output, and other columns are ignored.
    """

    def extract_ngrams(block: pa.Table) -> np.ndarray:
        return ngrams.extract_block_ngrams(block, model.order)

    def score_block(block: pa.Table, entries: ngrams.NgramEntries) -> pa.Table:
        lengths = block["lengths"][0].values.to_numpy()
        counts = entries.counts(size=1)
        smoothed_total = model.tokens + BASELINE_PRIOR * (model.vocabulary + 1)
        columns = {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": lengths,
            "n_known": run_sums(counts > 0, lengths),
            "base_score": run_sums(
                np.log10((counts + BASELINE_PRIOR) / smoothed_total), lengths
            ),
            "score": run_sums(model.log_probabilities(entries), lengths),
        }
        return pa.table(columns)

    spark = documents.sparkSession
    tables = [model.table(spark, size) for size in range(1, model.order + 1)]
    with ScratchSpace(spark) as scratch:
        blocks = ngrams.build_text_blocks(documents)
        blocks = write_bucketed(
            blocks, scratch.new_folder(), "shard", bucket_count(spark)
        )
        scores = (
            store(
                ngrams.map_blocks_with_entries(
                    pass_blocks,
                    tables,
                    model.shards,
                    extract_ngrams,
                    score_block,
                    _SCORES,
                )
            )
            for pass_blocks in _split_into_passes(
                blocks, model.shards * _SCORED_TOKENS_PER_SHARD
            )
        )
        return reduce(DataFrame.union, scores)


def good_turing_discounts(spectrum: list[int]) -> list[float]:
    """Return the Katz discount per count, given the number of n-grams with count 0, 1, ..., k + 1.

    A count is left undiscounted if the spectrum is too irregular to give a factor between 0 and 1.
    """
    discounts = [1.0] * len(spectrum)
    max_count = len(spectrum) - 1
    if max_count * spectrum[max_count] < spectrum[1]:
        correction = max_count * spectrum[max_count] / spectrum[1]
        for count in filter(spectrum.__getitem__, range(1, max_count)):
            turing_ratio = (count + 1) * spectrum[count + 1] / (count * spectrum[count])
            if 0 < (discount := (turing_ratio - correction) / (1 - correction)) < 1:
                discounts[count] = discount
    return discounts


def _split_into_passes(blocks: DataFrame, tokens_per_pass: int) -> list[DataFrame]:
    """Split `blocks` by block number range, so each pass can skip reading the other blocks."""
    n_tokens = total(blocks.select(F.explode("lengths").alias("length")), "length")
    quantiles = np.linspace(0, 1, n_tokens // tokens_per_pass + 2)[1:].tolist()
    upper_bounds = blocks.agg(F.percentile_approx("shard", quantiles)).first()[0] or [0]
    ranges = pairwise([-1, *sorted(set(upper_bounds[:-1])), np.iinfo(np.int64).max])
    return [
        blocks.filter(F.col("shard").between(lower + 1, upper))
        for lower, upper in ranges
    ]


def _count_ngrams_per_block(texts: DataFrame, size: int, shards: int) -> DataFrame:
    def count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, tokens, lengths in ngrams.iter_token_chunks(batches):
            grams = ngrams.extract_ngrams(tokens, lengths, size)
            counts = ngrams.sum_by_ngram(grams, count=np.ones(len(grams), np.int64))
            yield from ngrams.pack_entries(counts, shards).to_batches()

    return texts.mapInArrow(count_ngrams, packed_schema(ngrams.layout(size, _COUNT)))


def _sum_by_suffix(
    counts: DataFrame, size: int, suffix_size: int, shards: int
) -> DataFrame:
    """Within each shard, sum the counts of n-grams that share their last `suffix_size` words."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        sums = ngrams.sum_by_ngram(
            ngrams.unpack_words(shard, size)[:, -suffix_size:],
            count=_unpack_counts(shard),
        )
        return ngrams.pack_entries(sums, shards)

    schema = packed_schema(ngrams.layout(suffix_size, _COUNT))
    return counts.groupBy("shard").applyInArrow(aggregate_shard, schema)


def _unpack_counts(shard: pa.Table) -> np.ndarray:
    return from_binary_array(shard["count"], ngrams.ENTRY_DTYPE["count"])


def _get_complete_ngrams(shard: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's n-grams and counts, excluding those that extend before a text's start."""
    words = ngrams.unpack_words(shard, size)
    counts = _unpack_counts(shard)
    is_complete = words[:, 0] != ngrams.NOTHING
    return (
        (words, counts)
        if is_complete.all()
        else (words[is_complete], counts[is_complete])
    )


def _compute_frequency_spectrum(
    counts: DataFrame, size: int, max_count: int
) -> tuple[int, int, list[int]]:
    """Return the total and distinct n-gram counts, and how many have count 0, ..., `max_count`."""

    def compute_shard_spectrum(shard: pa.Table) -> pa.Table:
        return pa.table(
            np.unique_counts(_get_complete_ngrams(shard, size)[1])._asdict()
        )

    spectrum = counts.groupBy("shard").applyInArrow(
        compute_shard_spectrum, "values bigint, counts bigint"
    )
    frequency = F.col("values")
    n_ngrams = F.col("counts")
    spectrum_aggs = (
        F.sum(F.when(frequency == count, n_ngrams)) for count in range(max_count + 1)
    )
    sums = [
        n or 0
        for n in spectrum.agg(
            F.sum(frequency * n_ngrams), F.sum(n_ngrams), *spectrum_aggs
        ).first()
    ]
    return sums[0], sums[1], sums[2:]


def _with_backoff(
    model: KatzModel, size: int, contexts: DataFrame, continuations: DataFrame
) -> DataFrame:
    """Add totals and backoff weights to `contexts`, computed from the n-grams that extend them."""
    mass_dtype = ngrams.layout(size, *_MASSES)

    def extract_suffixes(shard: pa.Table) -> np.ndarray:
        return _get_complete_ngrams(shard, size + 1)[0][:, 1:]

    def compute_masses(shard: pa.Table, entries: ngrams.NgramEntries) -> pa.Table:
        words, counts = _get_complete_ngrams(shard, size + 1)
        sums = ngrams.sum_by_ngram(
            words[:, :-1],
            freed=counts - model.discounted(counts, size + 1),
            lower=10 ** model.log_probabilities(entries),
        )
        return ngrams.pack_entries(sums, model.shards)

    def compute_backoff_weights(partial_masses: pa.Table, shard: pa.Table) -> pa.Table:
        masses, (words, counts) = unpack_records(
            partial_masses, mass_dtype
        ), _get_complete_ngrams(shard, size)
        sums = ngrams.sum_by_ngram(
            np.concatenate([words, masses["words"]]),
            count=np.pad(counts, (0, len(masses))),
            **{name: np.pad(masses[name], (len(words), 0)) for name, _ in _MASSES},
        )
        pseudocount = sums["freed"] == 0
        totals = sums["count"] + pseudocount
        unseen_lower_mass = np.maximum(1 - sums["lower"], np.finfo(float).eps)
        weights = np.where(
            sums["lower"] > 0,
            (sums["freed"] + pseudocount) / totals / unseen_lower_mass,
            1,
        )
        entries = records(
            model.layout(size),
            words=sums["words"],
            count=sums["count"],
            total=totals,
            log_backoff=np.log10(weights),
        )
        return ngrams.pack_entries(entries, model.shards)

    tables = [
        *(model.table(contexts.sparkSession, n) for n in range(1, size)),
        contexts,
    ]
    schema = packed_schema(mass_dtype)
    partial_masses = ngrams.map_blocks_with_entries(
        continuations, tables, model.shards, extract_suffixes, compute_masses, schema
    )
    cogrouped = partial_masses.groupBy("shard").cogroup(
        contexts.toDF(*contexts.columns).groupBy("shard")
    )
    return cogrouped.applyInArrow(
        compute_backoff_weights, packed_schema(model.layout(size))
    )
