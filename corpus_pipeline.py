"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve the input columns. Edge cases are handled as documented by each stage's operator.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointledger.llm import jaccard_join, language_id, mixing, packing, queries, repeats
from pointledger.llm.frames import unnest_row, nest_row
from pointledger.llm.storage import ScratchSpace, store
from pointledger.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on `lang` and drop documents where no language reaches 45% of the words.

    Null texts and texts with no letters are dropped. A null `lang` only excludes a row from training.
    """
    return language_id.filter_by_language_share(
        docs, language_id.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Duplicate rows are reduced to one. Texts with no words are not duplicates of each other.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur under a smaller id, and drop documents left empty.

    Null and short texts are unchanged. Rows with the same id are not deduplicated against each other.
    """
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    A null source is treated as a separate source. Documents with no words are included once.
    """
    nested_df = nest_row(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    word_count = mixing.word_count(F.col("row.text"))
    mixed_df = mixing.mix_sources(
        nested_df, weights, word_count, queries.MIX_VOLUME, queries.MAX_COPIES
    )
    return unnest_row(mixing.replicate_rows(mixed_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens and return the pieces with their token ids.

    Upsampled copies are packed in a later pass (`lap`) over the curve to separate them from their
    originals. A null text produces only the end-of-text token.
    """
    copy_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    tokenizer_file = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = packing.pack_documents(
        docs, tokenizer_file, lap=F.row_number().over(copy_window) - 1
    )
    return queries.with_piece_checksums(pieces_df, "lap", "ids")


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    Each intermediate result is cleaned up as soon as the next one has been written.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in upstream_stages:
            with stack.pop_all():
                docs = stack.enter_context(ScratchSpace(spark)).store(
                    stage(spark, docs, sf_dir)
                )
        return store(final_stage(spark, docs, sf_dir))
