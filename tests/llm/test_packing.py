"""Test lossless sequence packing, cached tokenization and Hilbert curve properties."""

from __future__ import annotations

import os
from dataclasses import replace
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studylake.llm.packing import assemble_sequences, hilbert_keys, pack_pieces
from studylake.llm.queries import pack_settings
from studylake.llm.tokenization import Encoder
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_dataframe, random_words

FRAGMENTS = [
    *"aZé9'.,!#|<> \n\t ̸́̌\x1cΣİ字𝒳",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(
    scope="module",
    params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
    ids=str,
)
def encoders(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param[0]).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json)
    assert encoder.by_word == request.param[1]
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer(encoders, texts):
    token_ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    expected = [
        encoders[1].encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 3)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_contain_each_document_once_in_hilbert_order(spark):
    config = replace(pack_settings(), sequence_length=1000, pad_id=7)
    tokenizer = Tokenizer.from_file(config.tokenizer)
    pieces_df = pack_pieces(make_dataframe(spark, EDGE_CASE_DOCUMENTS), config)
    sequences = assemble_sequences(pieces_df, config).orderBy("sequence_id").collect()
    assert [(row.sequence_id, row.n_tokens) for row in sequences[:-1]] == [
        (n, 1000) for n in range(len(sequences) - 1)
    ]

    unpacked = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert token_ids[sequence.n_tokens :] == [7] * (1000 - sequence.n_tokens)
        for piece in sequence.pieces:
            if piece.start == 0:
                unpacked.append((str(piece.doc_id), []))
            assert (str(piece.doc_id), piece.start) == (
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(
                token_ids[piece.offset : piece.offset + piece.length]
            )
    expected = [
        (str(n), [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for n, text in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(unpacked) == sorted(expected)
    keys = [
        key
        for *_, key in to_sorted_tuples(pieces_df, "sequence_id", "offset", "curve_key")
    ]
    assert keys == sorted(keys)


def test_packs_similar_documents_together_regardless_of_partitioning(spark):
    topics = [random_words(topic, 30) for topic in range(4)]
    rows = [
        (n, " ".join(np.random.RandomState(n).choice(topics[n % 4], 300)))
        for n in range(200)
    ]
    rows += [(n, rows[0][1]) for n in range(200, 600, 4)]
    placements = to_sorted_tuples(
        pack_pieces(make_dataframe(spark, rows), pack_settings()),
        "sequence_id",
        "offset",
        "start",
        "doc_id",
    )
    topic_order = [
        doc_id % 4 for *_, start, doc_id in placements if start == 0 and doc_id < 200
    ]
    assert sum(left == right for left, right in pairwise(topic_order)) > 0.9 * len(
        topic_order
    )

    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    repacked_df = pack_pieces(
        make_dataframe(no_coalesce_session, rows[::-1]).repartition(2), pack_settings()
    )
    assert (
        to_sorted_tuples(repacked_df, "sequence_id", "offset", "start", "doc_id")
        == placements
    )


def test_power_of_two_length_sequence_is_not_padded(spark):
    pieces_df = pack_pieces(
        make_dataframe(spark, [(n, None) for n in range(4)]), pack_settings()
    )
    sequences_df = assemble_sequences(pieces_df, pack_settings())
    assert np.frombuffer(sequences_df.first().ids, "<u4").tolist() == [2] * 4
