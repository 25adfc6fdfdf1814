"""Tests that the input documents can be reconstructed exactly from packed sequences."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwise.llm.jobs import packed_pieces
from seatwise.llm.packing import HarmonicRule, Piece, pack_sequences
from seatwise.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300), max_size=60),
    st.integers(1, 128),
    st.integers(1, 40),
    st.integers(0, 128),
)
def test_packs_each_token_once_and_piece_counts_match_size_class(
    lengths, capacity, n_classes, slack
):
    documents = [
        Piece(doc_id, 0, np.arange(length)) for doc_id, length in enumerate(lengths)
    ]
    sequences = list(HarmonicRule(capacity, n_classes, slack).pack(documents))
    packed_tokens = [
        (piece.document, token)
        for _, pieces in sequences
        for piece in pieces
        for token in piece.ids
    ]
    assert sorted(packed_tokens) == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]
    for size_class, pieces in sequences:
        padding = capacity - sum(len(piece.ids) for piece in pieces)
        assert all(piece.ids[0] == piece.start for piece in pieces)
        assert padding >= 0 and (
            padding <= (slack + 1) * len(pieces) or pieces is sequences[-1][1]
        )
        if size_class < n_classes:
            assert [capacity // len(piece.ids) for piece in pieces] == [
                size_class
            ] * size_class


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), max_size=80), st.integers(1, 12))
def test_matches_reference_harmonic_packing_without_splitting(lengths, n_classes):
    documents = [
        Piece(doc_id, 0, np.arange(length)) for doc_id, length in enumerate(lengths)
    ]
    actual = [
        (k, [piece.document for piece in pieces])
        for k, pieces in HarmonicRule(60, n_classes, 60).pack(documents)
    ]
    expected = []
    remaining_docs = [
        doc_id for doc_id, length in enumerate(lengths) if length <= 60 / n_classes
    ]
    for k in range(1, n_classes):
        members = [
            doc_id
            for doc_id, length in enumerate(lengths)
            if 60 / (k + 1) < length <= 60 / k
        ]
        expected += [
            (k, members[start : start + k])
            for start in range(0, len(members) - k + 1, k)
        ]
        remaining_docs += members[len(members) // k * k :]
    free_capacity = 0
    for doc_id in remaining_docs:
        if lengths[doc_id] > free_capacity:
            expected = [*expected, (n_classes, [])]
            free_capacity = 60
        expected[-1][1].append(doc_id)
        free_capacity -= lengths[doc_id]
    assert sorted(actual) == sorted(expected)


def test_edge_case_documents_round_trip_through_packing(spark):
    tokenizer = Tokenizer()
    restored = defaultdict(dict)
    sequences = pack_sequences(
        make_edge_case_documents(spark).repartition(2),
        tokenizer,
        1,
        HarmonicRule(64),
        pad_id=9,
    ).collect()
    for sequence in sequences:
        tokens = np.frombuffer(sequence.tokens, TOKEN_ID_DTYPE).tolist()
        assert tokens[sequence.n_tokens :] == [9] * (64 - sequence.n_tokens)
        for piece in sequence.pieces:
            restored[piece.doc_id, piece.doc_row][piece.start] = tokens[
                piece.offset : piece.offset + piece.length
            ]
    actual = [
        (key[0], [token for start in sorted(parts) for token in parts[start]])
        for key, parts in restored.items()
    ]
    encode = tokenizer.encoder()
    expected = [
        (doc_id, [*encode(text or "").tolist(), 1])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert pack_sequences(make_empty_documents(spark), tokenizer, 1).count() == 0


def test_packs_sample_data_losslessly_with_little_padding(spark, sample_data):
    encode = Tokenizer().encoder()
    docs = pq.read_table(f"{sample_data}/documents.parquet").to_pylist()
    token_ids = {
        doc["doc_id"]: np.append(encode(doc["text"]), 1).astype(TOKEN_ID_DTYPE)
        for doc in docs
    }
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in packed_pieces(spark, sample_data).collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        by_document[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def get_contiguous_length(spans: list[tuple[int, int]]) -> int:
        starts, lengths = zip(*sorted(spans))
        *expected_starts, total = accumulate(lengths, initial=0)
        assert list(starts) == expected_starts
        return total

    assert {
        doc_id: get_contiguous_length(spans) for doc_id, spans in by_document.items()
    } == {key: len(token_ids[key]) for key in token_ids}
    sequence_lengths = [get_contiguous_length(spans) for spans in by_sequence.values()]
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.985 * 2048
