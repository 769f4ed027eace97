"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target word count, entropy balancing picks
those closest in relative entropy to sampling every document once. Rates are exponentially tilted,
`min(max_copies, exp(multiplier * size))`, with one multiplier per source that minimises a convex
dual. Its Hessian is diagonal, so a Newton step for all sources takes one aggregation. Per-source
state is never collected to the driver, so there can be as many sources as documents.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pointledger.llm.batches import Batches, map_text_batches
from pointledger.llm.frames import (
    repartition_and_sort,
    total,
    unnest_row,
    with_running_sum,
    nest_row,
)
from pointledger.llm.storage import ScratchSpace, store
from pointledger.llm.words import word_counts

_NEWTON_STEPS = 60
# Approximate number of documents per rounding group. Rounding error carries over within a group.
_DOCUMENTS_PER_GROUP = 2_000


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return map_text_batches(
        lambda texts: pa.array(word_counts(texts)), "bigint", text, 1 << 20
    )


def cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source, weight`, assigning `weights` round-robin in code point order, nulls last."""
    order = [F.col("source").asc_nulls_last()]
    ranked = with_running_sum(
        documents.select("source").distinct(), "rank", F.lit(1), order
    )
    weight = F.lit([float(w) for w in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    volume: float = 1.0,
    max_copies: int = 2,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add `size, source_size, target, rate, copies` to rows with a `doc_id` and a `source`.

    A budget of `volume` times the total size is allocated to sources by `weight` in `weights`. Each
    target is capped at `max_copies` times its source's size, and the excess is redistributed. Rates
    meet each target within the relative `tolerance`. Long documents are dropped first when
    downsampling and repeated first when upsampling. `copies` is the rate rounded up or down in
    descending size order, so each document offsets the rounding error of the preceding ones.

    A null source is treated as a regular source, and a source with no weight gets a target of 0.
    Documents of null or zero size get one copy. Duplicate rows count as separate documents. Size
    ties are broken by a hash of `doc_id`, which may be null, so results are deterministic
    regardless of partitioning. Empty input gives empty output. Other columns are preserved unless
    an output has the same name.
    """
    # Wrap the source in a struct to make it a null-safe join key.
    source_key = F.struct("source")
    size = F.coalesce(size.cast("bigint"), F.lit(0))
    nested_df = nest_row(
        documents, source=source_key, size=size, draw=F.xxhash64("doc_id")
    )
    weights = weights.groupBy(source_key.alias("source")).agg(
        F.max("weight").alias("weight")
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        histogram = scratch.store(nested_df.groupBy("source", "size").count())
        targets = _allocate_targets(histogram, weights, volume, max_copies, scratch)
        multipliers = store(
            _solve_dual(histogram, targets, max_copies, tolerance, scratch)
        )

    group_id = F.xxhash64(
        "source", F.pmod("draw", F.ceil(F.col("documents") / _DOCUMENTS_PER_GROUP))
    )
    output_cols = ("size", "source_size", "target", "rate")
    rates_df = nested_df.join(multipliers, "source").withColumns(
        {"rate": _sampling_rate(max_copies), "lot": group_id}
    )
    rates_df = repartition_and_sort(
        rates_df.select("row", "lot", "draw", *output_cols),
        "lot",
        F.desc("size"),
        "draw",
    )
    schema = StructType([*rates_df.schema, StructField("copies", LongType())])
    return unnest_row(rates_df.mapInArrow(_round_rates, schema), *output_cols, "copies")


def replicate_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times."""
    exploded_df = nest_row(
        mixed_df, copy=F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    )
    return unnest_row(exploded_df)


def _allocate_targets(
    histogram: DataFrame,
    weights: DataFrame,
    volume: float,
    max_copies: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Allocate a target size to each source by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    size, count = F.col("size"), F.col("count")
    sources = histogram.groupBy("source").agg(
        F.sum(count).alias("documents"),
        F.sum(count * size).alias("source_size"),
        F.min(F.when(size > 0, size)).alias("least_size"),
    )
    sources = scratch.store(sources.join(weights, "source", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_copies)
    budget = volume * total(sources, "source_size")
    level = 0.0
    prev_num_capped = -1
    while True:
        is_capped = weight * level >= cap
        num_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            _decimal_sum(F.when(is_capped, cap)),
            _decimal_sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * level, cap)).drop(
                "weight"
            )
        level = (budget - (capped_size or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _decimal_sum(values: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result is order-independent."""
    return F.sum(values.cast("decimal(38,12)")).cast("double")


def _sampling_rate(max_copies: int) -> Column:
    """Return the exponentially tilted sampling rate, capped at `max_copies`.

    Zero and capped targets are special cases: their rate is fixed and has no finite multiplier.
    """
    tilted_rate = F.least(
        F.exp(F.col("multiplier") * F.col("size")), F.lit(float(max_copies))
    )
    return (
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("target") <= 0, 0.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(tilted_rate)
    )


def _solve_dual(
    histogram: DataFrame,
    targets: DataFrame,
    max_copies: int,
    tolerance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Solve for each source's `multiplier` using Newton's method with a bisection fallback.

    The dual's gradient is the expected word count minus the target. Steps are taken in log space,
    where the equation has the same root and is much closer to linear.
    """
    multiplier = F.col("multiplier")
    target = F.col("target")
    expected = F.col("expected")
    log_shrinkage = F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0))
    state = targets.withColumns(
        {
            "multiplier": F.lit(0.0),
            "low": log_shrinkage / F.col("least_size"),
            "high": math.log(max_copies) / F.col("least_size"),
        }
    )
    state_cols = state.columns
    rate = _sampling_rate(max_copies)
    expected_words = F.col("count") * F.col("size") * rate
    is_converged = F.abs(expected - target) <= tolerance * F.greatest(
        target, F.lit(1.0)
    )
    low = F.when(expected < target, multiplier).otherwise(F.col("low"))
    high = F.when(expected > target, multiplier).otherwise(F.col("high"))
    newton = multiplier + F.log(F.try_divide(target, expected)) * F.try_divide(
        expected, "hessian"
    )
    next_multiplier = F.when(is_converged, multiplier).when(
        (low < newton) & (newton < high), newton
    )
    updates = {
        "multiplier": next_multiplier.otherwise((low + high) / 2),
        "low": low,
        "high": high,
    }
    for _ in range(_NEWTON_STEPS):
        source_stats = histogram.join(state, "source").groupBy(*state_cols)
        source_stats = source_stats.agg(
            _decimal_sum(expected_words).alias("expected"),
            _decimal_sum(
                F.when(rate < max_copies, expected_words * F.col("size"))
            ).alias("hessian"),
        )
        state = scratch.store(
            source_stats.withColumns(updates).select(
                *state_cols, is_converged.alias("met")
            )
        )
        if not total(state, (~F.col("met")).cast("int")):
            return state.select(
                "source", "documents", "source_size", "target", "multiplier"
            )
    raise ArithmeticError(
        f"The rates did not come within {tolerance} of their targets."
    )


def _round_rates(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Add `copies` by rounding each rate with error diffusion.

    Rows must be sorted by rounding group (`lot`), then by descending size.
    """
    current_group_id, residual = None, 0.0
    for batch in batches:
        copies = []
        for group_id, size, rate in zip(
            *(batch[name].to_pylist() for name in ("lot", "size", "rate"))
        ):
            if group_id != current_group_id:
                current_group_id, residual = group_id, 0.0
            residual += rate * size
            num_copies = (
                math.ceil(rate)
                if residual >= (math.floor(rate) + 0.5) * size
                else math.floor(rate)
            )
            residual -= num_copies * size
            copies.append(num_copies)
        yield batch.append_column("copies", pa.array(copies, pa.int64()))
