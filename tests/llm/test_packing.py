import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pointledger.llm import queries
from pointledger.llm.byte_bpe import ByteBpe
from pointledger.llm.hilbert import hilbert_keys
from pointledger.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u2003\x1c!'éa1",
    "  ",
    "! !",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_bpe(tokenizer_file):
    return ByteBpe(tokenizer_file)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
@example(["\n\n<|endoftext|>", "a \n\n!", " !", "a  ", "é\u00a0 \u00a0é"])
def test_token_ids_match_reference_tokenizer(byte_bpe, plain_ids, texts):
    ids, counts = byte_bpe.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [plain_ids(text) for text in texts]


def test_encodes_very_long_whitespace_run(byte_bpe, plain_ids):
    text = "a" + "\n" * 1_200_001 + "b"
    assert byte_bpe.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(queries.tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_chunks_reconstruct_every_document(spark, tokenizer_file, plain_ids):
    rng = random.Random(6)
    texts = (
        [generate_text(rng, rng.randint(1, 200)) for _ in range(40)]
        + EDGE_CASE_TEXTS
        + ["same"] * 30
    )
    rows = [*enumerate(texts), (None, texts[0])]
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "ids", "lap", "position"
    )
    packed_df = pack_documents(df, tokenizer_file, length=64)
    assembled = assemble_sequences(packed_df, 64).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in assembled}

    restored, position = defaultdict(list), 0
    for chunk in packed_df.orderBy("sequence_id", "offset").collect():
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 64)
        assert (
            chunk.start == len(restored[chunk.doc_id])
            and 0 < chunk.length <= 64 - chunk.offset
        )
        restored[chunk.doc_id].extend(
            sequences[chunk.sequence_id][chunk.offset :][: chunk.length]
        )
        position += chunk.length
    assert restored == {doc_id: [*plain_ids(text), 0] for doc_id, text in rows}
    assert {len(ids) for ids in sequences.values()} == {64}

    rerun_df = pack_documents(
        create_documents_df(spark, reversed(rows), 5), tokenizer_file, length=64
    )
    assert Counter(rerun_df.drop("ids").collect()) == Counter(
        packed_df.drop("ids").collect()
    )


def test_orders_by_epoch_and_clusters_similar_documents(spark, tokenizer_file):
    rng = random.Random(7)
    langs = rng.choices(list(SYLLABLES), k=240)
    df = create_documents_df(
        spark, [(n, generate_text(rng, 150, lang)) for n, lang in enumerate(langs)]
    )
    first_chunks_df = pack_documents(
        df, tokenizer_file, lap=F.col("doc_id") % 2
    ).filter("start = 0")
    ordered_ids = [
        row.doc_id for row in first_chunks_df.orderBy("sequence_id", "offset").collect()
    ]
    assert [n % 2 for n in ordered_ids] == [0] * 120 + [1] * 120
    assert np.mean([langs[a] == langs[b] for a, b in pairwise(ordered_ids)]) > 0.85


def test_handles_duplicate_rows_and_empty_table(spark, tokenizer_file):
    packed_df = pack_documents(
        create_documents_df(spark, [(1, "a"), (1, "a")]), tokenizer_file
    )
    assert sorted(packed_df.select("doc_id", "length", "offset").collect()) == [
        (1, 2, 0),
        (1, 2, 2),
    ]
    assert (
        pack_documents(create_documents_df(spark, []), tokenizer_file).collect() == []
    )
