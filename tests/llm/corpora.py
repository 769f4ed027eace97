"""Small test corpora and reference implementations. All texts and vectors are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.operators.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ly", "ed", "an", "st"],
    "de": ["sch", "ung", "keit", "ü", "ß", "er", "ein", "st"],
    "es": ["ción", "ñ", "ado", "que", "os", "ll", "an", "ra"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 345 !?",
    "a",
    "ÄÖ aB\u00a0c\x00 日本語 😀",
    "x" * 70_000,
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, length: int, lang: str = "en") -> str:
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    )
    return " ".join(tokens)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` rows."""
    padded_rows = [(*row, *[None] * (4 - len(row)), len(row[1] or "")) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, EMBEDDINGS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, and one whose name needs escaping."""
    return df.withColumns({name: F.lit(name) for name in ("row", "a.b`c", *names)})


def assert_conflicting_columns_preserved(row, *names: str) -> None:
    assert all(row[name] == name for name in ("row", "a.b`c", *names))


def normalize_vectors(vectors: list[list[float]]) -> np.ndarray:
    max_dim = max(map(len, vectors))
    matrix = np.array([vector + [0.0] * (max_dim - len(vector)) for vector in vectors])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def connected_component_labels(ids: list[int], adjacency: np.ndarray) -> list[int]:
    labels = np.array(ids)
    while (
        labels
        != (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def reference_repeats(rows, window):
    """Yield the expected `doc_id, spans, kept` per document, using an index of all byte windows."""
    encoded_docs = [
        (float("inf") if n is None else n, (text or "").encode()) for n, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(encoded_docs):
        for offset in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[offset : offset + window], rank)
    for (doc_id, _), (rank, data) in zip(rows, encoded_docs):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if min_rank_by_window[data[offset : offset + window]] < rank:
                duplicate_mask[offset : offset + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
