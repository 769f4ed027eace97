"""Predefined jobs that each apply one corpus operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.llm import (
    embedding_dedup,
    jaccard_join,
    katz,
    language_id,
    mixing,
    nearest,
    packing,
    repeats,
    word_pieces,
)
from pointledger.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"


def katz_scores(spark: SparkSession, data_dir: str, order: int = 2) -> DataFrame:
    """Train a Katz backoff model on 90% of the documents and score every document."""
    documents = _read(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=10)
    model = katz.train_katz(documents.filter(~is_held_out), order)
    return katz.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = word_pieces.read_vocabulary(
        vocabulary_file or tokenizer_path("piece_bpe_32k.model")
    )
    counts = word_pieces.count_word_pieces(
        _read(spark, data_dir, "documents"), vocabulary
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top `k` cosine neighbours of each vector whose id is a multiple of `query_every`."""
    embeddings = _read(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return nearest.find_nearest_neighbours(queries, embeddings, k)


def removed_repeats(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Deduplicate substrings across documents; report span statistics and a retained-text hash."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    with_spans = repeats.find_repeats(documents, window)
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return with_spans.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join.jaccard_join(_read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.98."""
    return embedding_dedup.find_near_duplicate_embeddings(
        _read(spark, data_dir, "embeddings")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    length: int = 1024,
) -> DataFrame:
    """Pack all documents in Hilbert curve order and return the position of each piece."""
    tokenizer_file = tokenizer_file or tokenizer_path(PACKING_TOKENIZER)
    documents = _read(spark, data_dir, "documents")
    return with_piece_checksums(
        packing.pack_documents(documents, tokenizer_file, length)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and classify every document."""
    documents = _read(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = language_id.train_language_model(documents.filter(~is_held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1 and return the sampled word count per document."""
    documents = _read(spark, data_dir, "documents")
    doc_sizes = documents.select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")
    )
    weights = mixing.cyclic_weights(documents, SOURCE_WEIGHTS)
    mixed = mixing.mix_sources(
        doc_sizes, weights, F.col("size"), MIX_VOLUME, MAX_COPIES
    )
    sampled_words = F.col("copies") * F.col("size")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "rate",
        "copies",
    )


def with_piece_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select piece metadata, a CRC-32 checksum of the token ids, and any `extra_columns`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    metadata_columns = ("doc_tokens", "sequence_id", "offset", "curve_key")
    return pieces.select(
        "doc_id", "start", "length", checksum, *metadata_columns, *extra_columns
    )


def tokenizer_path(name: str) -> str:
    """Resolve a vocabulary file name against the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or name the file."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC-32 of `doc_id` as a string. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
