"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, its byte n-grams and a lexicon. Learned transition
scores disambiguate words from their neighbours while allowing a language switch at any position.
Labels are only available per document, so training concatenates phrases into synthetic
code-switched sequences with a known label for every word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointledger.llm import crf
from pointledger.llm.arrays import (
    GOLDEN_RATIO,
    concat_ranges,
    run_indices,
    run_offsets,
    run_sums,
)
from pointledger.llm.batches import (
    to_byte_buffer,
    rebatch_by_bytes,
    to_list_array,
    map_text_batches,
    to_struct_array,
)
from pointledger.llm.words import WORD_PATTERN, distinct_words, word_hashes
from pointledger.operators.frames import create_local_df, with_columns_evaluated_once

UNDETERMINED = "und"

_FEATURE_BITS = 18
_LEXICON_SLOTS = 1 << 20
_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (1, 2, 3)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LEXICON_MIN_COUNT = 3
_PHRASE_WORDS = 8
_BATCH_WORDS = 2_000
_MIN_STEPS = 50
_LEARNING_RATE = 0.2
# Limit on (text bytes * number of languages) that a task labels in one chunk.
_CHUNK_BUDGET = 24 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Uses one megabyte per language, regardless of the training set size."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: pa.Array) -> np.ndarray:
        """Return the emission score (sum of feature weights) for each word and language."""
        batch_scores = [np.zeros((0, len(self.languages)), np.float32)]
        for batch in rebatch_by_bytes(
            [pa.record_batch({"word": words})], "word", 1 << 20
        ):
            features = _extract_features(batch["word"], self.lexicon)
            batch_scores.append(
                sum(run_sums(self.weights.take(f, axis=0), n) for f, n in features)
            )
        return np.concatenate(batch_scores)


def train_language_model(
    labelled_df: DataFrame,
    sample_documents: int = 4_000,
    sample_phrases: int = 24_000,
    epochs: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, using a sample balanced across languages.

    Samples up to `sample_documents` distinct texts by hash, then up to `sample_phrases` eight-word
    phrases from anywhere in those texts, with at least one per language. Only the sampled phrases
    are collected to the driver. Rows with a null `lang` or no letters are skipped. If no rows
    remain, the model only predicts `und`. Partitioning and duplicate rows do not affect the result.
    """
    phrases = _sample_phrases(labelled_df, sample_documents, sample_phrases)
    languages = pc.unique(phrases["lang"]).to_pylist() or [UNDETERMINED]
    words, indices, lengths = _distinct_words_with_letters(
        phrases["phrase"].combine_chunks()
    )
    words = _normalise_words(words).take(indices)
    phrase_labels = pc.index_in(phrases["lang"], pa.array(languages)).to_numpy()
    labels = np.repeat(phrase_labels, lengths)
    model = LanguageModel(
        languages,
        lexicon=_build_lexicon(words, labels),
        weights=np.zeros((1 << _FEATURE_BITS, len(languages)), np.float32),
        transitions=np.zeros((len(languages), len(languages)), np.float32),
    )
    if len(languages) > 1:
        rng = np.random.default_rng(seed)
        order = _shuffle_phrases(phrase_labels, lengths, rng)
        _fit_adagrad(model, words.take(order), labels[order], epochs, rng)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the dominant language of `text` (`lang_pred`) and its expected word share (`score`).

    Each text is scored as a single sequence, regardless of length. Words with no letters are
    skipped, and a text that is null or has no letters gets `und` and 0. Ties are broken by language
    sort order. Rows are classified independently without a shuffle, so duplicates are preserved and
    empty input gives empty output. Other columns are preserved unless an output has the same name.
    """
    prediction = _predict_language(model)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_share(
    documents: DataFrame, model: LanguageModel, min_share: float = 0.45
) -> DataFrame:
    """Filter to documents where one language accounts for at least `min_share` of the words.

    The default is just below 0.5 to retain texts split evenly between two known languages.
    """
    prediction = _predict_language(model)
    return documents.filter(
        (prediction["score"] > 0) & (prediction["score"] >= min_share)
    )


def label_words(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `words` array with `word, lang, probability` for each word in `text` with a letter."""
    result_type = "array<struct<word: string, lang: string, probability: float>>"
    return documents.withColumn("words", _apply_model(model, _label_texts, result_type))


def _apply_model(
    model: LanguageModel, predict_fn: Callable, result_type: str
) -> Column:
    chunk_bytes = _CHUNK_BUDGET // max(len(model.languages), 4)
    text = F.make_valid_utf8("text")
    return map_text_batches(
        lambda texts: predict_fn(texts, model), result_type, text, chunk_bytes
    )


def _predict_language(model: LanguageModel) -> Column:
    return _apply_model(model, _classify_texts, "lang_pred string, score double")


def _classify_texts(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words, indices, lengths = _distinct_words_with_letters(texts)
    scores = model.scores(_normalise_words(words)).take(indices, axis=0)
    marginals = crf.compute_marginals(scores, lengths, model.transitions).astype(
        np.float64
    )
    shares = run_sums(marginals, lengths) / np.maximum(lengths, 1)[:, None]
    predicted_ids = np.where(lengths > 0, shares.argmax(axis=1), len(model.languages))
    languages = pa.array([*model.languages, UNDETERMINED])
    return to_struct_array(
        lang_pred=languages.take(predicted_ids), score=shares.max(axis=1).clip(0, 1)
    )


def _label_texts(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words, indices, lengths = _distinct_words_with_letters(texts)
    scores = model.scores(_normalise_words(words)).take(indices, axis=0)
    marginals = crf.compute_marginals(scores, lengths, model.transitions)
    predictions = pa.array(model.languages).take(marginals.argmax(axis=1))
    labelled = to_struct_array(
        word=words.take(indices), lang=predictions, probability=marginals.max(axis=1)
    )
    return to_list_array(labelled, lengths)


def _distinct_words_with_letters(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the output of `distinct_words`, restricted to words that contain a letter."""
    words, indices, lengths = distinct_words(texts)
    has_letter = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
    token_mask = has_letter[indices]
    new_indices = np.cumsum(has_letter) - 1
    return (
        words.filter(has_letter),
        new_indices[indices[token_mask]],
        run_sums(token_mask, lengths),
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words, _PUNCTUATION))


def _extract_features(
    words: pa.Array, lexicon: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the weight matrix row indices and per-word feature counts for each feature type."""
    data, offsets = to_byte_buffer(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    byte_windows = np.ndarray(
        len(data), "<u4", np.pad(data, (0, 4)), strides=(1,)
    ).astype(np.uint64)

    def hash_features(feature_type: int, width: int, values: np.ndarray) -> np.ndarray:
        tagged = values & np.uint64((1 << 8 * width) - 1) | np.uint64(
            (8 * feature_type + width) << 32
        )
        return (tagged * GOLDEN_RATIO >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)

    for width in _AFFIX_BYTES:
        has_affix = lengths >= width
        yield hash_features(
            0, width, byte_windows[starts[has_affix]]
        ), has_affix.astype(np.int64)
        yield hash_features(
            1, width, byte_windows[offsets[1:][has_affix] - width]
        ), has_affix.astype(np.int64)
    for width in _NGRAM_BYTES:
        counts = np.maximum(lengths - width + 1, 0)
        yield hash_features(
            2, width, byte_windows[concat_ranges(starts, counts)]
        ), counts
    yield hash_features(
        3, 4, lexicon[_lexicon_slots(words)].astype(np.uint64)
    ), np.ones_like(lengths)


def _lexicon_slots(words: pa.Array) -> np.ndarray:
    return (word_hashes(words)[0] % np.uint64(_LEXICON_SLOTS)).astype(np.int64)


def _build_lexicon(words: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Map each hashed word to a bitmask of the languages in which it is frequent."""
    lexicon = np.zeros(_LEXICON_SLOTS, np.uint32)
    keys = labels.astype(np.int64) * _LEXICON_SLOTS + _lexicon_slots(words)
    keys, counts = np.unique(keys, return_counts=True)
    labels, slots = np.divmod(keys[counts >= _LEXICON_MIN_COUNT], _LEXICON_SLOTS)
    np.bitwise_or.at(lexicon, slots, (1 << labels % 32).astype(np.uint32))
    return lexicon


def _sample_phrases(
    labelled_df: DataFrame, max_documents: int, max_phrases: int
) -> pa.Table:
    """Collect a stratified sample of `lang, phrase` rows, sorted by language and then by hash."""
    lang = F.col("lang").cast("string")
    text = F.col("text").cast("string")
    valid_df = labelled_df.select(
        lang.alias("lang"), text.alias("text"), F.xxhash64(text).alias("draw")
    )
    valid_df = valid_df.filter(lang.isNotNull() & text.rlike(r"\p{L}"))
    doc_counts = valid_df.groupBy("lang").agg(F.approx_count_distinct("draw")).collect()
    num_languages = max(len(doc_counts), 1)

    def take_lowest_hashes(df: DataFrame, limit: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        return df.withColumn("place", rank).filter(
            F.col("place") <= max(limit // num_languages, 1)
        )

    # Hashes are uniform, so prefiltering to twice each language's quota retains its lowest hashes
    # while bounding the size of each window partition.
    doc_counts = F.broadcast(
        create_local_df(
            labelled_df.sparkSession, doc_counts, "lang string, size bigint"
        )
    )
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "size"
    ) < 2 * max_documents / num_languages + 30
    candidates = (
        valid_df.join(doc_counts, "lang")
        .filter(is_candidate)
        .select("lang", "draw")
        .distinct()
    )
    sampled_df = valid_df.join(
        F.broadcast(take_lowest_hashes(candidates, max_documents)),
        ["lang", "draw"],
        "semi",
    )
    # Scripts without spaces produce very long words, so split them into bounded-length tokens.
    token_pattern = F.lit(WORD_PATTERN.removesuffix("+") + "{1,40}")
    tokens = F.regexp_extract_all(F.make_valid_utf8("text"), token_pattern, 0)
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(_PHRASE_WORDS))
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, _PHRASE_WORDS), " ")
    )
    phrases_df = with_columns_evaluated_once(sampled_df.distinct(), words=tokens)
    phrases_df = phrases_df.select(
        "lang", "draw", F.posexplode(phrases).alias("number", "phrase")
    )
    phrases_df = phrases_df.filter(F.col("phrase").rlike(r"\p{L}"))
    sampled_phrases = take_lowest_hashes(
        phrases_df.withColumn("draw", F.xxhash64("draw", "number")), max_phrases
    )
    return sampled_phrases.toArrow().sort_by(
        [("lang", "ascending"), ("draw", "ascending")]
    )


def _shuffle_phrases(
    labels: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return word indices that randomly reorder single-language segments of about three phrases."""
    segment_lengths = np.diff(
        run_offsets(labels, np.cumsum(rng.random(len(labels)) < 1 / 3))
    )
    sort_keys = np.repeat(rng.permutation(len(segment_lengths)), segment_lengths)
    return np.argsort(np.repeat(sort_keys, lengths), kind="stable")


def _fit_adagrad(
    model: LanguageModel,
    words: pa.Array,
    labels: np.ndarray,
    epochs: int,
    rng: np.random.Generator,
) -> None:
    """Fit the model in place by AdaGrad on the conditional log-likelihood."""
    batches = []
    for start in range(0, len(words), _BATCH_WORDS):
        feature_ids, counts = zip(
            *_extract_features(words.slice(start, _BATCH_WORDS), model.lexicon)
        )
        word_indices = np.concatenate([run_indices(n) for n in counts])
        active_ids, inverse = np.unique(
            np.concatenate(feature_ids), return_inverse=True
        )
        batches.append(
            (labels[start : start + _BATCH_WORDS], word_indices, active_ids, inverse)
        )

    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for step in range(max(epochs * len(batches), _MIN_STEPS) if batches else 0):
        batch_labels, word_indices, active_ids, inverse = batches[step % len(batches)]
        # Train on short sequences so the model does not rely on context that short texts lack.
        lengths = np.diff(run_offsets(np.cumsum(rng.random(len(batch_labels)) < 1 / 6)))
        scores = _sum_by_group(
            word_indices, model.weights[active_ids].take(inverse, axis=0)
        )
        score_grad, transition_grad = crf.compute_gradients(
            scores, lengths, model.transitions, batch_labels
        )
        weight_grad = _sum_by_group(inverse, score_grad.take(word_indices, axis=0))
        weight_accumulator[active_ids] += weight_grad**2
        model.weights[active_ids] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_accumulator[active_ids])
        )
        transition_accumulator += transition_grad**2
        model.transitions[:] -= (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_accumulator)
        )


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(group_ids, column) for column in values.T], axis=1)
