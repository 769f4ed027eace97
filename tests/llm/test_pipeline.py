"""End-to-end tests of each pipeline stage on a synthetic corpus with known duplicates and edge cases."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pointledger import filesystem
from pointledger.llm import queries
from pointledger.llm.storage import store
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words,
)

CONFLICTING_COLUMNS = ("score", "digest", "spans", "size", "copies", "target", "lap")
CLEAN_DOC_IDS = range(90)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    langs, sources = list(SYLLABLES), ["a", "b", None]
    clean_rows = [
        (n, generate_text(rng, 150, langs[n % 3]), langs[n % 3], sources[n // 30])
        for n in CLEAN_DOC_IDS
    ]
    return [
        *clean_rows,
        clean_rows[0],
        (100, clean_rows[3][1], "en", "a"),
        (101, apply_random_edits(rng, clean_rows[6][1], 1), None, "a"),
        (102, f"Before|{clean_rows[9][1][:200]}|after", "en", "a"),
        (103, None, None, None),
        (104, "12 34", "en", "a"),
        (None, generate_text(rng, 5_000), "en", "a"),
    ]


@pytest.fixture(scope="module")
def outputs(spark, rows):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), *CONFLICTING_COLUMNS
    )
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, ""))
        stage_outputs[name] = docs_df.collect()
    return stage_outputs


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_language_id_drops_only_documents_with_no_detected_language(outputs):
    assert ids(outputs["language_id"]) == Counter(
        [*CLEAN_DOC_IDS, 0, 100, 101, 102, None]
    )


def test_jaccard_join_keeps_one_document_per_duplicate_group(outputs):
    assert ids(outputs["jaccard_join"]) == Counter([*CLEAN_DOC_IDS, 102, None])


def test_suffix_array_dedup_removes_only_the_repeated_passage(rows, outputs):
    texts = {row.doc_id: row.text for row in outputs["suffix_array_dedup"]}
    unchanged = {n: text for n, text, _, _ in rows if n is None or n in CLEAN_DOC_IDS}
    assert texts == unchanged | {102: "Before||after"}


def test_mixing_increases_word_count_by_50_percent(outputs):
    before = outputs["suffix_array_dedup"]
    after = outputs["mix_sources"]
    word_counts = [
        sum(len(words(row.text)) for row in stage_rows)
        for stage_rows in (before, after)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert set(after) < set(before) and max(ids(after).values()) == 2
    assert_conflicting_columns_preserved(after[0], *CONFLICTING_COLUMNS)


def test_packing_assigns_each_copy_to_a_separate_epoch(outputs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    packed = {}
    for chunk in sorted(outputs["packing"], key=lambda chunk: chunk.start):
        packed.setdefault((chunk.doc_id, chunk.lap), []).extend(
            np.frombuffer(chunk.ids, "<u4")
        )
    texts = Counter(
        (n, tokenizer.decode(tokens[:-1])) for (n, _), tokens in packed.items()
    )
    assert texts == Counter((row.doc_id, row.text) for row in outputs["mix_sources"])


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_intermediate_results_are_deleted(spark, tmp_path, monkeypatch):
    create_documents_df(spark, [(1, "text")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    input_files, exists_by_stage = [], []

    def record_input_files(spark, docs_df, _):
        input_files.append(docs_df.inputFiles()[0])
        exists_by_stage.append([filesystem.exists(spark, file) for file in input_files])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", record_input_files)] * 4)
    assert corpus_pipeline.run(spark, str(tmp_path)).first().text == "text"
    assert exists_by_stage[-1] == [True, False, False, True]
