"""Test that sequence packing preserves token IDs, fills sequences and balances load across ranks."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyrail.llm import queries, tokenizing
from tallyrail.llm.packing import PackingConfig, pack_documents
from tallyrail.llm.tokenizing import TOKEN_DTYPE, TextEncoder, resolve_vocabulary_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EOS_ID = 2


class Tokenizers:
    """The encoder under test and the reference tokenizer it must match."""

    def __init__(self, name):
        self.path = resolve_vocabulary_path(name)
        self.encoder, self.plain = TextEncoder(self.path), Tokenizer.from_file(
            str(self.path)
        )

    def ids(self, text):
        return self.plain.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word():
    return Tokenizers(queries.PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def by_byte():
    return Tokenizers("byte_bpe_50k.json")


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.text(" \t\x0b\x1c\xa0\u0301's1Σİ"), min_size=1, max_size=5)
)
def test_encoder_matches_reference_tokenizer(by_word, by_byte, texts):
    texts = [*texts, "a<|endoftext|> b"]
    for tokenizer_pair in (by_word, by_byte):
        actual = [
            np.frombuffer(ids, TOKEN_DTYPE).tolist()
            for ids in tokenizer_pair.encoder.encode(pa.array(texts))
        ]
        assert actual == list(map(tokenizer_pair.ids, texts))


def test_encoder_handles_word_cache_overflow(by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 3_000)
    encoder = TextEncoder(by_word.path)
    for text in (generate_text(seed, 50) for seed in range(5)):
        (encoded,) = encoder.encode(pa.array([text]))
        assert np.frombuffer(encoded, TOKEN_DTYPE).tolist() == by_word.ids(text)


def test_packing_assigns_tiers_fills_sequences_and_balances_ranks(spark, by_word):
    rng = random.Random(9)
    config = PackingConfig(tiers=(16, 64, 256), ranks=2)
    texts = {n: generate_text(n, int(rng.lognormvariate(2, 1.3))) for n in range(1_500)}
    docs_df = create_documents_df(spark, texts.items()).coalesce(1)
    pieces = pack_documents(
        docs_df, TextEncoder(by_word.path), EOS_ID, config
    ).collect()

    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in texts.items():
        doc_pieces, expected_ids = pieces_by_doc[doc_id], [*by_word.ids(text), EOS_ID]
        assert (
            np.frombuffer(
                b"".join(piece.token_ids for piece in doc_pieces), TOKEN_DTYPE
            ).tolist()
            == expected_ids
        )
        boundaries = [0, *accumulate(piece.length for piece in doc_pieces)]
        assert boundaries == [
            *(piece.start for piece in doc_pieces),
            doc_pieces[0].doc_tokens,
        ]
    split_short_docs = [
        doc_pieces
        for doc_pieces in pieces_by_doc.values()
        if doc_pieces[1:] and doc_pieces[0].doc_tokens <= 256
    ]
    assert len(split_short_docs) < 0.1 * len(texts)

    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    for seq in sequences:
        boundaries = accumulate(piece.length for piece in seq[:-1])
        assert [piece.offset for piece in seq] == [0, *boundaries]
        assert seq[0].context == min(
            tier for tier in config.tiers if tier >= seq[0].length
        )
    padding = sorted(
        seq[0].context - sum(piece.length for piece in seq) for seq in sequences
    )
    assert set(padding[:-1]) == {0} and {seq[0].context for seq in sequences} == set(
        config.tiers
    )
    assert any(seq[0].context == 256 and seq[-1].doc_tokens <= 16 for seq in sequences)

    total_imbalance = total_cost = 0
    for step in group_pieces(pieces, "step_id", "rank").values():
        costs = [
            sum(p.length**2 for p in step if p.rank == rank)
            for rank in range(config.ranks)
        ]
        total_imbalance = total_imbalance + max(costs) - min(costs)
        total_cost = total_cost + sum(costs)
        assert len({piece.context for piece in step}) == 1
    assert total_imbalance < 0.03 * total_cost


def test_packs_each_token_exactly_once_for_edge_cases(spark, by_word):
    docs_df = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    config = PackingConfig(pool_tokens=200)
    packed_df = pack_documents(docs_df, TextEncoder(by_word.path), EOS_ID, config)
    actual = Counter(
        (piece.doc_id, position, token)
        for piece in packed_df.collect()
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, TOKEN_DTYPE).tolist(), piece.start
        )
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in edge_case_rows()
        for indexed_token in enumerate([*by_word.ids(text), EOS_ID])
    )
    sequence_offsets = collect_sorted_rows(packed_df, "sequence_id", "offset")
    assert len(sequence_offsets) == len(set(sequence_offsets))


def test_packing_is_independent_of_row_order_within_partition(spark, by_word):
    rows = [(n % 5, generate_text(n % 7, 10)) for n in range(40)]
    encoder = TextEncoder(by_word.path)
    config = PackingConfig(tiers=(32, 64))
    forward, backward = (
        collect_sorted_rows(
            pack_documents(
                create_documents_df(spark, ordered_rows).coalesce(1),
                encoder,
                EOS_ID,
                config,
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward
